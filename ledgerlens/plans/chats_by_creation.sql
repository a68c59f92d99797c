-- All chats, oldest first.
SELECT _id, fecha_creacion, version_esquema FROM chats
