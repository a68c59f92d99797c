-- Shortfall debts that late consumption changed: the debt at the checkpoint's close and now.
WITH e AS (SELECT DISTINCT ON (l.id_consumo_registro) l.*, r.numero FROM resource_ledger l
           JOIN rounds r USING (id_ronda, codigo_partida) WHERE r.numero IS NOT NULL),
cp AS (SELECT DISTINCT codigo_partida, numero AS checkpoint FROM rounds WHERE numero > 0 AND numero % 10 = 0),
closed AS (SELECT cp.*, (SELECT min(e.id_consumo_registro) FROM e WHERE e.codigo_partida = cp.codigo_partida
                         AND e.numero > cp.checkpoint) AS closed_by FROM cp),
st AS (SELECT codigo_partida,
              min(id_recurso) FILTER (WHERE tipo_recurso = 'consumo' AND upper(nombre) LIKE '%ALI%') AS alimento,
              min(id_recurso) FILTER (WHERE tipo_recurso = 'consumo' AND upper(nombre) LIKE '%ENERG%') AS energia
       FROM resource_catalog GROUP BY codigo_partida),
kinds AS (SELECT codigo_partida, 'alimento' AS concepto, alimento AS id_recurso, 5000 AS minimo FROM st
          UNION ALL SELECT codigo_partida, 'energia', energia, 3000 FROM st
          UNION ALL SELECT DISTINCT codigo_partida, 'pbn', id_recurso, 2000 FROM resource_catalog WHERE tipo_recurso = 'pbn'),
g AS (SELECT DISTINCT c.codigo_partida, c.checkpoint, c.closed_by, p.id_pais, k.concepto, k.id_recurso, k.minimo
      FROM closed c JOIN countries p USING (codigo_partida) JOIN kinds k USING (codigo_partida)
      JOIN balances b ON b.codigo_partida = c.codigo_partida AND b.id_pais = p.id_pais AND b.id_recurso = k.id_recurso),
t AS (SELECT g.codigo_partida, g.checkpoint, g.id_pais, g.concepto, g.id_recurso, g.minimo,
             coalesce(sum(e.unidades_consumidas), 0) AS ahora,
             coalesce(sum(e.unidades_consumidas) FILTER (WHERE e.id_consumo_registro > g.closed_by), 0) AS tarde
      FROM g LEFT JOIN e ON e.codigo_partida = g.codigo_partida AND e.id_pais = g.id_pais
           AND e.id_recurso = g.id_recurso AND e.numero BETWEEN g.checkpoint - 9 AND g.checkpoint
      GROUP BY ALL),
d AS (SELECT *, round(greatest(minimo - (ahora - tarde), 0) * 1.5)::BIGINT AS deuda_cierre,
             round(greatest(minimo - ahora, 0) * 1.5)::BIGINT AS deuda_actual FROM t)
SELECT codigo_partida, checkpoint::INTEGER AS checkpoint, id_pais, concepto, id_recurso,
       tarde::BIGINT AS unidades_tardias, deuda_cierre, deuda_actual
FROM d WHERE deuda_cierre <> deuda_actual
