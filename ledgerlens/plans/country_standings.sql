-- Countries ranked within their game by total stock.
WITH c AS (SELECT DISTINCT codigo_partida, id_pais, estado FROM countries),
b AS (SELECT codigo_partida, id_pais, count(*) AS cuentas, sum(cantidad) AS st
      FROM (SELECT DISTINCT codigo_partida, id_pais, id_recurso, cantidad FROM balances) GROUP BY ALL),
x AS (SELECT c.codigo_partida, c.id_pais, c.estado, coalesce(b.cuentas, 0) AS cuentas, coalesce(b.st, 0)::BIGINT AS stock_total
      FROM c LEFT JOIN b USING (codigo_partida, id_pais))
SELECT *, row_number() OVER (PARTITION BY codigo_partida ORDER BY stock_total DESC, id_pais)::INTEGER AS posicion FROM x
