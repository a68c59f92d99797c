-- Per chat and resource: proposals, units and estimated value offered versus requested.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages WHERE contenido.propuesta_comercio IS NOT NULL),
items AS (
  SELECT _id, chat_id, 'ofrecido' AS lado, unnest(contenido.propuesta_comercio.recursos_ofrecidos) AS it FROM m
  UNION ALL
  SELECT _id, chat_id, 'solicitado', unnest(contenido.propuesta_comercio.recursos_solicitados) FROM m)
SELECT chat_id, it.id_recurso AS id_recurso, count(DISTINCT _id) AS propuestas,
       coalesce(sum(it.cantidad) FILTER (WHERE lado = 'ofrecido'), 0)::BIGINT AS unidades_ofrecidas,
       coalesce(sum(it.cantidad) FILTER (WHERE lado = 'solicitado'), 0)::BIGINT AS unidades_solicitadas,
       coalesce(sum(it.valor_estimado) FILTER (WHERE lado = 'ofrecido'), 0)::BIGINT AS valor_ofrecido,
       coalesce(sum(it.valor_estimado) FILTER (WHERE lado = 'solicitado'), 0)::BIGINT AS valor_solicitado
FROM items WHERE it.id_recurso IS NOT NULL GROUP BY ALL
