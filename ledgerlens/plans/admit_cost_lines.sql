-- Initial-cost lines replayed per account in building order; refused lines use no stock.
WITH RECURSIVE l AS (SELECT DISTINCT id_construccion, codigo_partida, id_pais, id_recurso, cantidad FROM building_lines
                     WHERE tipo_linea = 'costo_inicial'),
b AS (SELECT DISTINCT codigo_partida, id_pais, id_recurso, cantidad FROM balances),
k AS (SELECT DISTINCT codigo_partida, id_recurso, 3 * limite_produccion AS cap FROM resource_catalog),
s AS (SELECT l.*, b.cantidad AS opening, k.cap,
             row_number() OVER (PARTITION BY l.codigo_partida, l.id_pais, l.id_recurso ORDER BY l.id_construccion) AS i
      FROM l JOIN b USING (codigo_partida, id_pais, id_recurso) LEFT JOIN k USING (codigo_partida, id_recurso)),
f AS (SELECT id_construccion, codigo_partida, id_pais, id_recurso, i, opening >= cantidad AS ok,
             CASE WHEN opening >= cantidad THEN (CASE WHEN cap IS NOT NULL AND opening - cantidad > cap THEN cap ELSE opening - cantidad END)
                  ELSE opening END AS bal
      FROM s WHERE i = 1
      UNION ALL
      SELECT s.id_construccion, s.codigo_partida, s.id_pais, s.id_recurso, s.i, f.bal >= s.cantidad,
             CASE WHEN f.bal >= s.cantidad THEN (CASE WHEN s.cap IS NOT NULL AND f.bal - s.cantidad > s.cap THEN s.cap ELSE f.bal - s.cantidad END)
                  ELSE f.bal END
      FROM f JOIN s ON s.codigo_partida = f.codigo_partida AND s.id_pais = f.id_pais AND s.id_recurso = f.id_recurso AND s.i = f.i + 1)
SELECT id_construccion, id_recurso, id_pais, codigo_partida, CASE WHEN ok THEN 'ACCEPTED' ELSE 'REJECTED' END AS status,
       CASE WHEN ok THEN NULL ELSE '-20030' END AS error_code, bal AS saldo_despues FROM f
UNION ALL
SELECT id_construccion, id_recurso, id_pais, codigo_partida, 'REJECTED', '-20031', NULL::BIGINT FROM l
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.codigo_partida = l.codigo_partida AND b.id_pais = l.id_pais AND b.id_recurso = l.id_recurso)
