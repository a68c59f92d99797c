-- Base production credited to active countries' consumable and building-material accounts.
SELECT DISTINCT b.codigo_partida, b.id_pais, b.id_recurso, k.produccion_base AS credito
FROM balances b
JOIN countries c ON c.codigo_partida = b.codigo_partida AND c.id_pais = b.id_pais AND c.estado = 'ACTIVO'
JOIN resource_catalog k ON k.codigo_partida = b.codigo_partida AND k.id_recurso = b.id_recurso
WHERE k.tipo_recurso IN ('consumo', 'construccion')
