-- Checkpoint grant of 10,000 to every PBN account not yet granted this round.
WITH latest AS (SELECT codigo_partida, max(id_ronda) AS id_ronda FROM rounds GROUP BY 1),
lr AS (SELECT r.codigo_partida, r.id_ronda FROM rounds r JOIN latest USING (codigo_partida, id_ronda)
       WHERE r.numero > 0 AND r.numero % 10 = 0),
a AS (SELECT DISTINCT b.codigo_partida, b.id_pais, b.id_recurso FROM balances b
      JOIN resource_catalog k ON k.codigo_partida = b.codigo_partida AND k.id_recurso = b.id_recurso AND k.tipo_recurso = 'pbn')
SELECT a.codigo_partida, lr.id_ronda, a.id_pais, a.id_recurso, 10000::BIGINT AS unidades_producidas
FROM a JOIN lr USING (codigo_partida)
WHERE NOT EXISTS (SELECT 1 FROM resource_ledger g WHERE g.codigo_partida = a.codigo_partida AND g.id_pais = a.id_pais
                  AND g.id_recurso = a.id_recurso AND g.id_ronda = lr.id_ronda AND g.tipo_registro = 'pbn')
