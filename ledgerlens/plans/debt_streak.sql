-- Consecutive checkpoints in debt up to each checkpoint, per account (recursive walk down).
WITH RECURSIVE e AS (SELECT DISTINCT ON (l.id_consumo_registro) l.*, r.numero FROM resource_ledger l
           JOIN rounds r USING (id_ronda, codigo_partida)
           WHERE r.numero > 0 AND r.numero % 10 = 0 AND l.id_recurso IS NOT NULL),
v AS (SELECT codigo_partida, id_pais, id_recurso, numero AS checkpoint, max(deuda_generada) AS valor,
             row_number() OVER (PARTITION BY codigo_partida, id_pais, id_recurso ORDER BY numero) AS k
      FROM e GROUP BY codigo_partida, id_pais, id_recurso, numero),
walk AS (SELECT codigo_partida, id_pais, id_recurso, checkpoint, k AS at, CASE WHEN valor > 0 THEN 1 ELSE 0 END AS racha,
                valor > 0 AS going FROM v
         UNION ALL
         SELECT w.codigo_partida, w.id_pais, w.id_recurso, w.checkpoint, w.at - 1,
                w.racha + CASE WHEN p.valor > 0 THEN 1 ELSE 0 END, p.valor > 0
         FROM walk w JOIN v p ON p.codigo_partida = w.codigo_partida AND p.id_pais = w.id_pais
                              AND p.id_recurso = w.id_recurso AND p.k = w.at - 1
         WHERE w.going)
SELECT codigo_partida, id_pais, id_recurso, checkpoint::INTEGER AS checkpoint, max(racha)::INTEGER AS racha
FROM walk GROUP BY ALL
