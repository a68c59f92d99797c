-- Clean ledger: distinct entries with a known round, a known account when a resource is named, and valid flags.
SELECT DISTINCT ON (id_consumo_registro) l.* FROM resource_ledger l
WHERE EXISTS (SELECT 1 FROM rounds r WHERE r.id_ronda = l.id_ronda AND r.codigo_partida = l.codigo_partida)
  AND (l.id_recurso IS NULL OR EXISTS (SELECT 1 FROM balances b WHERE b.id_recurso = l.id_recurso
                                       AND b.id_pais = l.id_pais AND b.codigo_partida = l.codigo_partida))
  AND (l.produccion_suspendida IS NULL OR l.produccion_suspendida IN ('S', 'N'))
  AND (l.produccion_disminuida IS NULL OR l.produccion_disminuida IN ('S', 'N'))
