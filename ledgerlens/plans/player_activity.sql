-- Per seated player: games, messages, likes and reports received, medals.
WITH p AS (SELECT alias, count(DISTINCT codigo_partida) AS partidas FROM memberships GROUP BY 1),
m AS (SELECT remitente_alias AS alias, count(*) AS mensajes,
             sum(coalesce(len(interacciones.likes_usuarios), 0)) AS likes,
             sum(coalesce(len(interacciones.denuncias), 0)) AS den
      FROM (SELECT DISTINCT ON (_id) * FROM messages) WHERE remitente_alias IS NOT NULL GROUP BY 1),
s AS (SELECT DISTINCT alias, codigo_partida, id_pais FROM memberships),
c AS (SELECT DISTINCT codigo_partida, id_pais FROM countries),
a AS (SELECT codigo_partida, id_pais, count(DISTINCT id_logro) AS n FROM achievements GROUP BY ALL),
med AS (SELECT s.alias, sum(a.n) AS n FROM s JOIN c USING (codigo_partida, id_pais) JOIN a USING (codigo_partida, id_pais) GROUP BY 1)
SELECT p.alias, p.partidas, coalesce(m.mensajes, 0) AS mensajes, coalesce(m.likes, 0)::BIGINT AS likes_recibidos,
       coalesce(m.den, 0)::BIGINT AS denuncias_recibidas, coalesce(med.n, 0)::BIGINT AS medallas
FROM p LEFT JOIN m USING (alias) LEFT JOIN med USING (alias)
