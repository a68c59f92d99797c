-- Per country and category: buildings, initial cost, upkeep and yield per round.
WITH b AS (SELECT DISTINCT * FROM building_lines)
SELECT codigo_partida, id_pais, categoria, count(DISTINCT id_construccion) AS edificios,
       coalesce(sum(cantidad) FILTER (WHERE tipo_linea = 'costo_inicial'), 0)::BIGINT AS costo_inicial,
       coalesce(sum(cantidad) FILTER (WHERE tipo_linea = 'costo_periodico'), 0)::BIGINT AS mantenimiento,
       coalesce(sum(cantidad) FILTER (WHERE tipo_linea = 'produccion'), 0)::BIGINT AS produccion
FROM b GROUP BY ALL
