-- Latest-round ledger changes applied in id order, clamped to 3 x limit after each step.
WITH RECURSIVE latest AS (SELECT codigo_partida, max(id_ronda) AS id_ronda FROM rounds GROUP BY 1),
b AS (SELECT DISTINCT codigo_partida, id_pais, id_recurso, cantidad FROM balances),
k AS (SELECT DISTINCT codigo_partida, id_recurso, 3 * limite_produccion AS cap FROM resource_catalog),
ch AS (SELECT DISTINCT ON (l.id_consumo_registro) l.codigo_partida, l.id_pais, l.id_recurso, l.id_consumo_registro,
              l.unidades_producidas - l.unidades_consumidas AS change
       FROM resource_ledger l JOIN latest USING (codigo_partida, id_ronda) WHERE l.id_recurso IS NOT NULL),
s AS (SELECT ch.*, b.cantidad AS opening, k.cap,
             row_number() OVER (PARTITION BY ch.codigo_partida, ch.id_pais, ch.id_recurso ORDER BY ch.id_consumo_registro) AS i
      FROM ch JOIN b USING (codigo_partida, id_pais, id_recurso) LEFT JOIN k USING (codigo_partida, id_recurso)),
f AS (SELECT codigo_partida, id_pais, id_recurso, i, opening,
             CASE WHEN cap IS NOT NULL AND opening + change > cap THEN cap ELSE opening + change END AS bal,
             cap IS NOT NULL AND opening + change > cap AS cut
      FROM s WHERE i = 1
      UNION ALL
      SELECT s.codigo_partida, s.id_pais, s.id_recurso, s.i, f.opening,
             CASE WHEN s.cap IS NOT NULL AND f.bal + s.change > s.cap THEN s.cap ELSE f.bal + s.change END,
             f.cut OR (s.cap IS NOT NULL AND f.bal + s.change > s.cap)
      FROM f JOIN s ON s.codigo_partida = f.codigo_partida AND s.id_pais = f.id_pais AND s.id_recurso = f.id_recurso AND s.i = f.i + 1)
SELECT codigo_partida, id_pais, id_recurso, opening AS saldo_inicial, arg_max(bal, i) AS saldo_final,
       max(i) AS n_cambios, bool_or(cut) AS recortado
FROM f GROUP BY codigo_partida, id_pais, id_recurso, opening
