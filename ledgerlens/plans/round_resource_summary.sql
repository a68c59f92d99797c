-- Per game, round number and resource: produced, consumed, owed, entries, countries, suspended.
WITH e AS (SELECT DISTINCT ON (l.id_consumo_registro) l.*, r.numero FROM resource_ledger l
           JOIN rounds r USING (id_ronda, codigo_partida))
SELECT codigo_partida, numero, id_recurso, sum(unidades_producidas)::BIGINT AS producidas,
       sum(unidades_consumidas)::BIGINT AS consumidas, sum(deuda_generada)::BIGINT AS deuda,
       count(*) AS entradas, count(DISTINCT id_pais) AS paises,
       count(*) FILTER (WHERE produccion_suspendida = 'S') AS suspendidas
FROM e GROUP BY ALL
