-- Active countries with a debt counter of at least three become eliminated.
SELECT DISTINCT codigo_partida, id_pais,
       CASE WHEN estado = 'ACTIVO' AND contador_rondas_deuda >= 3 THEN 'ELIMINADO' ELSE estado END AS estado,
       coalesce(estado = 'ACTIVO' AND contador_rondas_deuda >= 3, false) AS cambiado
FROM countries
