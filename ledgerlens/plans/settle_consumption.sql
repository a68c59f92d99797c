-- One consumption pass of active countries' consumables: need = rounded city blocks.
WITH c AS (SELECT DISTINCT codigo_partida, id_pais, round(manzanas_ciudad)::BIGINT AS necesidad FROM countries
           WHERE estado = 'ACTIVO' AND manzanas_ciudad IS NOT NULL),
b AS (SELECT DISTINCT b.codigo_partida, b.id_pais, b.id_recurso, b.cantidad FROM balances b
      JOIN resource_catalog k ON k.codigo_partida = b.codigo_partida AND k.id_recurso = b.id_recurso AND k.tipo_recurso = 'consumo')
SELECT b.codigo_partida, b.id_pais, b.id_recurso, c.necesidad, least(c.necesidad, b.cantidad) AS usado,
       greatest(0, c.necesidad - b.cantidad) AS deuda, b.cantidad - least(c.necesidad, b.cantidad) AS saldo_nuevo
FROM b JOIN c USING (codigo_partida, id_pais)
