-- Achievements held through the countries each player is seated for, zero included.
WITH s AS (SELECT DISTINCT alias, codigo_partida, id_pais FROM memberships),
c AS (SELECT DISTINCT codigo_partida, id_pais FROM countries),
a AS (SELECT codigo_partida, id_pais, count(DISTINCT id_logro) AS n FROM achievements GROUP BY ALL)
SELECT p.alias, coalesce(sum(a.n), 0)::BIGINT AS cantidad_medallas_obtenidas
FROM (SELECT DISTINCT alias FROM memberships) p
LEFT JOIN s ON s.alias = p.alias
LEFT JOIN c ON c.codigo_partida = s.codigo_partida AND c.id_pais = s.id_pais
LEFT JOIN a ON a.codigo_partida = c.codigo_partida AND a.id_pais = c.id_pais
GROUP BY p.alias
