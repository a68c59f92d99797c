-- Cost lines of each build request's reference building beside the requester's stock.
WITH r AS (SELECT DISTINCT ON (seq) * FROM game_requests WHERE tipo_solicitud = 'construccion'),
ref AS (SELECT codigo_partida, id_construccion_tipo, min(id_construccion) AS id_construccion FROM building_lines GROUP BY ALL),
l AS (SELECT DISTINCT id_construccion, id_recurso, cantidad FROM building_lines WHERE tipo_linea = 'costo_inicial'),
b AS (SELECT DISTINCT codigo_partida, id_pais, id_recurso, cantidad FROM balances)
SELECT r.seq, l.id_recurso, l.id_construccion, l.cantidad AS cantidad_requerida, coalesce(b.cantidad, 0) AS cantidad_disponible
FROM r JOIN ref USING (codigo_partida, id_construccion_tipo) JOIN l USING (id_construccion)
LEFT JOIN b ON b.codigo_partida = r.codigo_partida AND b.id_pais = r.id_pais AND b.id_recurso = l.id_recurso
