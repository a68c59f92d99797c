-- Values outside each enumerated column's allowed list.
SELECT 'resource_catalog.tipo_recurso' AS columna, tipo_recurso AS valor, count(*) AS filas FROM resource_catalog WHERE tipo_recurso NOT IN ('consumo', 'construccion', 'pbn') GROUP BY ALL
UNION ALL SELECT 'resource_ledger.produccion_suspendida', produccion_suspendida, count(*) FROM resource_ledger WHERE produccion_suspendida NOT IN ('S', 'N') GROUP BY ALL
UNION ALL SELECT 'resource_ledger.produccion_disminuida', produccion_disminuida, count(*) FROM resource_ledger WHERE produccion_disminuida NOT IN ('S', 'N') GROUP BY ALL
UNION ALL SELECT 'transports.tipo', tipo, count(*) FROM transports WHERE tipo NOT IN ('barco', 'tren', 'avion') GROUP BY ALL
UNION ALL SELECT 'building_lines.categoria', categoria, count(*) FROM building_lines WHERE categoria NOT IN ('transporte', 'produccion', 'fabrica', 'urbano') GROUP BY ALL
UNION ALL SELECT 'building_lines.tipo_linea', tipo_linea, count(*) FROM building_lines WHERE tipo_linea NOT IN ('costo_inicial', 'costo_periodico', 'produccion') GROUP BY ALL
UNION ALL SELECT 'countries.estado', estado, count(*) FROM countries WHERE estado NOT IN ('ACTIVO', 'ELIMINADO') GROUP BY ALL
UNION ALL SELECT 'game_requests.tipo_solicitud', tipo_solicitud, count(*) FROM game_requests WHERE tipo_solicitud NOT IN ('construccion', 'trueque', 'logro') GROUP BY ALL
UNION ALL SELECT 'messages.tipo_mensaje', tipo_mensaje, count(*) FROM messages WHERE tipo_mensaje NOT IN ('publico', 'privado') GROUP BY ALL
