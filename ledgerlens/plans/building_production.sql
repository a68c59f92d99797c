-- Production-category yields for each game's latest round not yet logged.
WITH latest AS (SELECT codigo_partida, max(id_ronda) AS id_ronda FROM rounds GROUP BY 1),
l AS (SELECT DISTINCT id_construccion, codigo_partida, id_pais, id_recurso, cantidad FROM building_lines
      WHERE tipo_linea = 'produccion' AND categoria = 'produccion')
SELECT l.codigo_partida, latest.id_ronda, l.id_construccion, l.id_pais, l.id_recurso, l.cantidad AS unidades_producidas
FROM l JOIN latest USING (codigo_partida)
WHERE EXISTS (SELECT 1 FROM balances b WHERE b.codigo_partida = l.codigo_partida AND b.id_pais = l.id_pais AND b.id_recurso = l.id_recurso)
  AND NOT EXISTS (SELECT 1 FROM resource_ledger g WHERE g.codigo_partida = l.codigo_partida AND g.id_pais = l.id_pais
                  AND g.id_recurso = l.id_recurso AND g.id_ronda = latest.id_ronda
                  AND g.tipo_registro = 'produccion_construccion' AND g.id_origen = l.id_construccion)
