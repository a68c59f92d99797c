-- Debt counter per country after the settlements of its game's latest checkpoint.
WITH e AS (SELECT DISTINCT ON (l.id_consumo_registro) l.*, r.numero FROM resource_ledger l
           JOIN rounds r USING (id_ronda, codigo_partida)
           WHERE r.numero IS NOT NULL AND l.tipo_registro IN ('consumo', 'consumo_pbn')),
top AS (SELECT codigo_partida, max(numero) AS n FROM rounds WHERE numero > 0 AND numero % 10 = 0 GROUP BY 1),
s AS (SELECT e.*, row_number() OVER (PARTITION BY e.codigo_partida, e.id_pais
              ORDER BY CASE WHEN tipo_registro = 'consumo' THEN 0 ELSE 1 END, id_origen NULLS LAST,
                       id_recurso NULLS LAST, id_consumo_registro) AS pos
      FROM e JOIN top ON top.codigo_partida = e.codigo_partida AND e.numero = top.n),
agg AS (SELECT codigo_partida, id_pais, count(*) AS n, max(pos) FILTER (WHERE deuda_generada = 0) AS last_clean FROM s GROUP BY ALL),
aft AS (SELECT s.codigo_partida, s.id_pais, count(*) AS k FROM s JOIN agg USING (codigo_partida, id_pais)
        WHERE s.deuda_generada <> 0 AND s.pos > agg.last_clean GROUP BY ALL),
c AS (SELECT DISTINCT codigo_partida, id_pais, contador_rondas_deuda FROM countries)
SELECT c.codigo_partida, c.id_pais,
       (CASE WHEN agg.n IS NULL THEN c.contador_rondas_deuda
             WHEN agg.last_clean IS NULL THEN c.contador_rondas_deuda + agg.n
             ELSE coalesce(aft.k, 0) END)::INTEGER AS contador
FROM c LEFT JOIN agg USING (codigo_partida, id_pais) LEFT JOIN aft USING (codigo_partida, id_pais)
