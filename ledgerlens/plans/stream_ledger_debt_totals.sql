-- Per country: logged debt, consumption, production and distinct entries.
WITH e AS (SELECT DISTINCT ON (id_consumo_registro) * FROM resource_ledger)
SELECT codigo_partida, id_pais, sum(deuda_generada)::BIGINT AS deuda, sum(unidades_consumidas)::BIGINT AS consumidas,
       sum(unidades_producidas)::BIGINT AS producidas, count(*) AS entradas
FROM e GROUP BY ALL
