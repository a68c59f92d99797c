-- Eliminated countries with the rows that go with them and those that block the deletion.
WITH roots AS (SELECT DISTINCT codigo_partida, id_pais FROM countries WHERE estado = 'ELIMINADO'),
counted AS (
  SELECT r.codigo_partida, r.id_pais,
    (SELECT count(DISTINCT m.alias) FROM memberships m
     WHERE m.codigo_partida = r.codigo_partida AND m.id_pais = r.id_pais) AS miembros,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM building_lines WHERE tipo_linea IS NOT NULL) b
     WHERE b.codigo_partida = r.codigo_partida AND b.id_pais = r.id_pais) AS lineas,
    (SELECT count(DISTINCT a.id_recurso) FROM balances a
     WHERE a.codigo_partida = r.codigo_partida AND a.id_pais = r.id_pais) AS cuentas,
    (SELECT count(DISTINCT l.id_logro) FROM achievements l
     WHERE l.codigo_partida = r.codigo_partida AND l.id_pais = r.id_pais) AS logros,
    (SELECT count(DISTINCT b.id_construccion) FROM building_lines b
     WHERE b.codigo_partida = r.codigo_partida AND b.id_pais = r.id_pais) AS construcciones,
    (SELECT count(DISTINCT e.id_consumo_registro) FROM resource_ledger e JOIN balances a
       ON a.codigo_partida = e.codigo_partida AND a.id_pais = e.id_pais AND a.id_recurso = e.id_recurso
     WHERE e.codigo_partida = r.codigo_partida AND e.id_pais = r.id_pais) AS asientos
  FROM roots r)
SELECT codigo_partida, id_pais, CASE WHEN miembros + lineas > 0 THEN 'BLOQUEADO' ELSE 'BORRADO' END AS resultado,
       miembros, lineas, cuentas, logros, construcciones, asientos
FROM counted
