-- Repeated capitals and round numbers within a game; rounds ending before they start.
SELECT 'capital_unica' AS regla, capital || '|' || codigo_partida AS clave, count(DISTINCT id_pais) AS filas
FROM countries WHERE capital IS NOT NULL GROUP BY capital, codigo_partida HAVING count(DISTINCT id_pais) >= 2
UNION ALL
SELECT 'numero_unico', codigo_partida || '|' || numero, count(DISTINCT id_ronda) FROM rounds
WHERE numero IS NOT NULL GROUP BY codigo_partida, numero HAVING count(DISTINCT id_ronda) >= 2
UNION ALL
SELECT DISTINCT 'fechas_ronda', id_ronda || '|' || codigo_partida, 1 FROM rounds WHERE fecha_fin < fecha_inicio
