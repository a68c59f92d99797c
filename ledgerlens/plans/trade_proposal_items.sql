-- One row per offered or requested item of every trade proposal.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages WHERE contenido.propuesta_comercio IS NOT NULL),
items AS (
  SELECT _id, chat_id, 'ofrecido' AS lado, generate_subscripts(contenido.propuesta_comercio.recursos_ofrecidos, 1) AS posicion,
         unnest(contenido.propuesta_comercio.recursos_ofrecidos) AS it FROM m
  UNION ALL
  SELECT _id, chat_id, 'solicitado', generate_subscripts(contenido.propuesta_comercio.recursos_solicitados, 1),
         unnest(contenido.propuesta_comercio.recursos_solicitados) FROM m)
SELECT _id, chat_id, lado, posicion::INTEGER AS posicion, it.id_recurso AS id_recurso, it.nombre AS nombre,
       it.cantidad AS cantidad, it.valor_estimado AS valor_estimado, it.transporte AS transporte
FROM items
