-- Per game and checkpoint: total debt, countries and accounts that owed.
WITH e AS (SELECT DISTINCT ON (l.id_consumo_registro) l.*, r.numero FROM resource_ledger l
           JOIN rounds r USING (id_ronda, codigo_partida)),
cp AS (SELECT DISTINCT codigo_partida, numero AS checkpoint FROM rounds WHERE numero > 0 AND numero % 10 = 0)
SELECT cp.codigo_partida, cp.checkpoint::INTEGER AS checkpoint,
       coalesce(sum(e.deuda_generada), 0)::BIGINT AS deuda_total,
       count(DISTINCT e.id_pais) FILTER (WHERE e.deuda_generada > 0) AS paises_con_deuda,
       count(DISTINCT (e.id_pais, coalesce(e.id_recurso, -1))) FILTER (WHERE e.deuda_generada > 0) AS cuentas_con_deuda
FROM cp LEFT JOIN e ON e.codigo_partida = cp.codigo_partida AND e.numero = cp.checkpoint
GROUP BY ALL
