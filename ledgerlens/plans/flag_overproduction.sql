-- Entries producing above their resource's limit flagged 'S' with a remark; others 'N' if unset.
WITH e AS (SELECT DISTINCT ON (id_consumo_registro) * FROM resource_ledger),
lim AS (SELECT DISTINCT k.codigo_partida, k.id_recurso, b.id_pais, k.limite_produccion
        FROM resource_catalog k JOIN balances b USING (codigo_partida, id_recurso)),
x AS (SELECT e.*, lim.limite_produccion AS lim FROM e LEFT JOIN lim USING (codigo_partida, id_recurso, id_pais))
SELECT id_consumo_registro,
       CASE WHEN unidades_producidas > 0 AND lim IS NOT NULL AND unidades_producidas > lim THEN 'S'
            WHEN unidades_producidas > 0 AND lim IS NOT NULL AND produccion_suspendida IS NULL THEN 'N'
            ELSE produccion_suspendida END AS produccion_suspendida,
       CASE WHEN unidades_producidas > 0 AND lim IS NOT NULL AND unidades_producidas > lim
            THEN coalesce(observacion, '') || ' Sobreproduccion: se suspende produccion para la proxima ronda.'
            ELSE observacion END AS observacion
FROM x
