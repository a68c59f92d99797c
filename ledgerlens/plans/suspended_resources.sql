-- Accounts flagged 'S' in each game's latest round (highest id).
WITH latest AS (SELECT codigo_partida, max(id_ronda) AS id_ronda FROM rounds GROUP BY 1)
SELECT DISTINCT l.codigo_partida, l.id_ronda, l.id_recurso, l.id_pais
FROM resource_ledger l JOIN latest USING (codigo_partida, id_ronda)
WHERE l.produccion_suspendida = 'S' AND l.id_recurso IS NOT NULL
