-- Compounding debt per account and checkpoint, folded in checkpoint order.
WITH RECURSIVE e AS (SELECT DISTINCT ON (l.id_consumo_registro) l.*, r.numero FROM resource_ledger l
           JOIN rounds r USING (id_ronda, codigo_partida)
           WHERE r.numero > 0 AND r.numero % 10 = 0 AND l.id_recurso IS NOT NULL),
g AS (SELECT codigo_partida, id_pais, id_recurso, numero AS checkpoint, sum(deuda_generada)::BIGINT AS gap,
             row_number() OVER (PARTITION BY codigo_partida, id_pais, id_recurso ORDER BY numero) AS k
      FROM e GROUP BY codigo_partida, id_pais, id_recurso, numero),
f AS (SELECT codigo_partida, id_pais, id_recurso, checkpoint, gap, k,
             CASE WHEN gap > 0 THEN gap ELSE 0 END::BIGINT AS d FROM g WHERE k = 1
      UNION ALL
      SELECT g.codigo_partida, g.id_pais, g.id_recurso, g.checkpoint, g.gap, g.k,
             CASE WHEN g.gap > 0 THEN round(g.gap + 1.5 * (CASE WHEN f.checkpoint = g.checkpoint - 10 THEN f.d ELSE 0 END))
                  ELSE 0 END::BIGINT
      FROM f JOIN g ON g.codigo_partida = f.codigo_partida AND g.id_pais = f.id_pais
                    AND g.id_recurso = f.id_recurso AND g.k = f.k + 1)
SELECT codigo_partida, id_pais, id_recurso, checkpoint::INTEGER AS checkpoint, gap, d AS deuda_acumulada FROM f
