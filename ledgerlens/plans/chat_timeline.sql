-- All messages of the league chat in time order.
SELECT DISTINCT ON (_id) _id, "timestamp", remitente_alias, destinatario_alias, tipo_mensaje,
       estado, contenido.tipo AS contenido_tipo
FROM messages WHERE chat_id = 'PARTIDA_LIGA_ABIERTA'
