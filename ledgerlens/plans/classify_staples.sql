-- Per game, the lowest-id consumable named like food ('ALI') and like energy ('ENERG').
SELECT codigo_partida,
       min(id_recurso) FILTER (WHERE tipo_recurso = 'consumo' AND upper(nombre) LIKE '%ALI%') AS alimento,
       min(id_recurso) FILTER (WHERE tipo_recurso = 'consumo' AND upper(nombre) LIKE '%ENERG%') AS energia
FROM resource_catalog GROUP BY codigo_partida
