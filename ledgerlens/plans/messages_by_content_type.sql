-- Messages of the four content types with a summary of their typed payload.
SELECT DISTINCT ON (_id) _id, chat_id, contenido.tipo AS contenido_tipo,
       coalesce(len(contenido.propuesta_comercio.recursos_ofrecidos), 0)::INTEGER AS n_ofrecidos,
       coalesce(len(contenido.propuesta_comercio.recursos_solicitados), 0)::INTEGER AS n_solicitados,
       contenido.accion_juego.costo_total AS costo_total,
       coalesce(len(contenido.estrategia_compartida.objetivos_finales), 0)::INTEGER AS n_objetivos
FROM messages
WHERE contenido.tipo IN ('texto', 'propuesta_comercio', 'accion_juego', 'estrategia_compartida')
