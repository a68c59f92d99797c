-- Units consumed per account and checkpoint over rounds n-9..n, 0 when none.
WITH e AS (SELECT DISTINCT ON (l.id_consumo_registro) l.*, r.numero FROM resource_ledger l
           JOIN rounds r USING (id_ronda, codigo_partida) WHERE r.numero IS NOT NULL),
cp AS (SELECT DISTINCT codigo_partida, numero AS checkpoint FROM rounds WHERE numero > 0 AND numero % 10 = 0),
acc AS (SELECT DISTINCT codigo_partida, id_pais, id_recurso FROM balances)
SELECT a.codigo_partida, a.id_pais, a.id_recurso, cp.checkpoint::INTEGER AS checkpoint,
       coalesce((SELECT sum(e.unidades_consumidas) FROM e
                 WHERE e.codigo_partida = a.codigo_partida AND e.id_pais = a.id_pais
                   AND e.id_recurso = a.id_recurso AND e.numero BETWEEN cp.checkpoint - 9 AND cp.checkpoint), 0)::BIGINT AS consumo_total
FROM acc a JOIN cp USING (codigo_partida)
