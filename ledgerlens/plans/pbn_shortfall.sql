-- Debt per checkpoint, country and PBN resource consumed below 2,000 units.
WITH e AS (SELECT DISTINCT ON (l.id_consumo_registro) l.*, r.numero FROM resource_ledger l
           JOIN rounds r USING (id_ronda, codigo_partida) WHERE r.numero IS NOT NULL),
cp AS (SELECT DISTINCT codigo_partida, numero AS checkpoint FROM rounds WHERE numero > 0 AND numero % 10 = 0),
g AS (SELECT DISTINCT c.codigo_partida, cp.checkpoint, c.id_pais, k.id_recurso AS recurso_pbn
      FROM countries c JOIN resource_catalog k ON k.codigo_partida = c.codigo_partida AND k.tipo_recurso = 'pbn'
      JOIN cp ON cp.codigo_partida = c.codigo_partida),
s AS (SELECT g.*, CASE WHEN EXISTS (SELECT 1 FROM balances b WHERE b.codigo_partida = g.codigo_partida
                                    AND b.id_pais = g.id_pais AND b.id_recurso = g.recurso_pbn)
                       THEN g.recurso_pbn END AS id_recurso FROM g),
t AS (SELECT s.*, CASE WHEN s.id_recurso IS NULL THEN 0 ELSE coalesce((SELECT sum(e.unidades_consumidas) FROM e
        WHERE e.codigo_partida = s.codigo_partida AND e.id_pais = s.id_pais AND e.id_recurso = s.id_recurso
          AND e.numero BETWEEN s.checkpoint - 9 AND s.checkpoint), 0) END::BIGINT AS consumo FROM s)
SELECT codigo_partida, checkpoint::INTEGER AS checkpoint, id_pais, recurso_pbn, id_recurso, consumo,
       round((2000 - consumo) * 1.5)::BIGINT AS deuda
FROM t WHERE consumo < 2000
