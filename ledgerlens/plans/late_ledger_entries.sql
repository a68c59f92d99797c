-- Entries recorded after a later round of the same game was already recorded.
WITH e AS (SELECT DISTINCT ON (l.id_consumo_registro) l.id_consumo_registro, l.codigo_partida, r.numero
           FROM resource_ledger l JOIN rounds r USING (id_ronda, codigo_partida) WHERE r.numero IS NOT NULL),
s AS (SELECT *, max(numero) OVER (PARTITION BY codigo_partida ORDER BY id_consumo_registro
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS visto FROM e)
SELECT id_consumo_registro, codigo_partida, numero::INTEGER AS numero, visto::INTEGER AS numero_visto,
       (visto - numero)::INTEGER AS rondas_tarde
FROM s WHERE visto > numero
