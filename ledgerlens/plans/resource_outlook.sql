-- Per game and catalog resource: stock, per-round base production, upkeep, yields and net flow.
WITH cat AS (SELECT DISTINCT ON (codigo_partida, id_recurso) codigo_partida, id_recurso, nombre, tipo_recurso, produccion_base
             FROM resource_catalog),
acc AS (SELECT DISTINCT codigo_partida, id_pais, id_recurso, cantidad FROM balances),
act AS (SELECT DISTINCT codigo_partida, id_pais FROM countries WHERE estado = 'ACTIVO'),
st AS (SELECT a.codigo_partida, a.id_recurso, sum(a.cantidad) AS stock_total, count(act.id_pais) AS n_act
       FROM acc a LEFT JOIN act USING (codigo_partida, id_pais) GROUP BY ALL),
fl AS (SELECT codigo_partida, id_recurso,
              sum(cantidad) FILTER (WHERE tipo_linea = 'costo_periodico') AS mant,
              sum(cantidad) FILTER (WHERE tipo_linea = 'produccion') AS rend
       FROM (SELECT DISTINCT * FROM building_lines) GROUP BY ALL),
x AS (SELECT cat.*, coalesce(st.stock_total, 0)::BIGINT AS stock_total,
             (CASE WHEN tipo_recurso IN ('consumo', 'construccion') THEN coalesce(produccion_base, 0) * coalesce(st.n_act, 0) ELSE 0 END)::BIGINT AS pb,
             coalesce(fl.mant, 0)::BIGINT AS mant, coalesce(fl.rend, 0)::BIGINT AS rend
      FROM cat LEFT JOIN st USING (codigo_partida, id_recurso) LEFT JOIN fl USING (codigo_partida, id_recurso))
SELECT codigo_partida, id_recurso, nombre, tipo_recurso, stock_total, pb AS produccion_base_ronda,
       mant AS mantenimiento_ronda, rend AS rendimiento_ronda, (pb + rend - mant)::BIGINT AS flujo_neto_ronda
FROM x
