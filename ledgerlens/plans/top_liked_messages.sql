-- The three most liked messages of every chat (likes = distinct likers).
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages),
s AS (SELECT _id, chat_id, remitente_alias, "timestamp",
             coalesce(len(list_filter(list_distinct(interacciones.likes_usuarios), lambda x: x IS NOT NULL)), 0)::BIGINT AS likes
      FROM m)
SELECT chat_id, row_number() OVER (PARTITION BY chat_id ORDER BY likes DESC, "timestamp" ASC NULLS LAST, _id)::INTEGER AS posicion,
       _id, remitente_alias, likes
FROM s QUALIFY posicion <= 3
