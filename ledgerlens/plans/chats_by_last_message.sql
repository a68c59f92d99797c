-- All chats with their stored last-message time.
SELECT _id, estadisticas.ultimo_mensaje AS ultimo_mensaje FROM chats
