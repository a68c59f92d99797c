-- Seated players who never sent a message in their game's chat.
SELECT DISTINCT ON (codigo_partida, alias) m.codigo_partida, m.alias, m.id_pais, m.fecha_union
FROM memberships m
WHERE NOT EXISTS (SELECT 1 FROM messages x WHERE x.chat_id = m.codigo_partida AND x.remitente_alias = m.alias)
