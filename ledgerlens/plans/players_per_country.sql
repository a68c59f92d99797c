-- Distinct players per country, with the sole player when there is one.
WITH c AS (SELECT DISTINCT codigo_partida, id_pais FROM countries),
m AS (SELECT codigo_partida, id_pais, count(DISTINCT alias) AS n, min(alias) AS a FROM memberships GROUP BY ALL)
SELECT c.codigo_partida, c.id_pais, coalesce(m.n, 0) AS jugadores, CASE WHEN m.n = 1 THEN m.a END AS unico
FROM c LEFT JOIN m USING (codigo_partida, id_pais)
