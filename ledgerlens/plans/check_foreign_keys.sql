-- Child keys pointing at no parent row, per declared reference.
SELECT 'balances_pais' AS referencia, id_pais || '|' || codigo_partida AS clave, count(*) AS filas FROM balances x
  WHERE id_pais IS NOT NULL AND codigo_partida IS NOT NULL AND NOT EXISTS (SELECT 1 FROM countries p WHERE p.id_pais = x.id_pais AND p.codigo_partida = x.codigo_partida) GROUP BY ALL
UNION ALL SELECT 'balances_recurso', id_recurso || '|' || codigo_partida, count(*) FROM balances x
  WHERE id_recurso IS NOT NULL AND codigo_partida IS NOT NULL AND NOT EXISTS (SELECT 1 FROM resource_catalog p WHERE p.id_recurso = x.id_recurso AND p.codigo_partida = x.codigo_partida) GROUP BY ALL
UNION ALL SELECT 'memberships_pais', id_pais || '|' || codigo_partida, count(*) FROM memberships x
  WHERE id_pais IS NOT NULL AND codigo_partida IS NOT NULL AND NOT EXISTS (SELECT 1 FROM countries p WHERE p.id_pais = x.id_pais AND p.codigo_partida = x.codigo_partida) GROUP BY ALL
UNION ALL SELECT 'achievements_pais', id_pais || '|' || codigo_partida, count(*) FROM achievements x
  WHERE id_pais IS NOT NULL AND codigo_partida IS NOT NULL AND NOT EXISTS (SELECT 1 FROM countries p WHERE p.id_pais = x.id_pais AND p.codigo_partida = x.codigo_partida) GROUP BY ALL
UNION ALL SELECT 'building_lines_pais', id_pais || '|' || codigo_partida, count(*) FROM building_lines x
  WHERE id_pais IS NOT NULL AND codigo_partida IS NOT NULL AND NOT EXISTS (SELECT 1 FROM countries p WHERE p.id_pais = x.id_pais AND p.codigo_partida = x.codigo_partida) GROUP BY ALL
UNION ALL SELECT 'building_lines_cuenta', id_recurso || '|' || id_pais || '|' || codigo_partida, count(*) FROM building_lines x
  WHERE id_recurso IS NOT NULL AND id_pais IS NOT NULL AND codigo_partida IS NOT NULL AND NOT EXISTS (SELECT 1 FROM balances p WHERE p.id_recurso = x.id_recurso AND p.id_pais = x.id_pais AND p.codigo_partida = x.codigo_partida) GROUP BY ALL
UNION ALL SELECT 'ledger_cuenta', id_recurso || '|' || id_pais || '|' || codigo_partida, count(*) FROM resource_ledger x
  WHERE id_recurso IS NOT NULL AND id_pais IS NOT NULL AND codigo_partida IS NOT NULL AND NOT EXISTS (SELECT 1 FROM balances p WHERE p.id_recurso = x.id_recurso AND p.id_pais = x.id_pais AND p.codigo_partida = x.codigo_partida) GROUP BY ALL
UNION ALL SELECT 'ledger_ronda', id_ronda || '|' || codigo_partida, count(*) FROM resource_ledger x
  WHERE id_ronda IS NOT NULL AND codigo_partida IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rounds p WHERE p.id_ronda = x.id_ronda AND p.codigo_partida = x.codigo_partida) GROUP BY ALL
