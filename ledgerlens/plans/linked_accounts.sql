-- Aliases of people with several, joined through shared addresses and telephones.
WITH RECURSIVE c AS (
    SELECT DISTINCT alias, 'c' || lower(trim(correo_electronico, ' ')) AS contact FROM user_rows
    WHERE alias <> '' AND trim(correo_electronico, ' ') <> ''
    UNION SELECT DISTINCT alias, 't' || trim(telefono, ' ') FROM user_rows WHERE alias <> '' AND trim(telefono, ' ') <> ''),
pairs AS (SELECT DISTINCT a.alias, b.alias AS other FROM c a JOIN c b USING (contact)),
reach AS (SELECT alias, other FROM pairs
          UNION SELECT r.alias, p.other FROM reach r JOIN pairs p ON p.alias = r.other),
people AS (SELECT alias, min(other) AS persona, count(DISTINCT other) AS n_alias FROM reach GROUP BY alias),
double AS (SELECT persona, codigo_partida FROM people JOIN memberships USING (alias)
           GROUP BY ALL HAVING count(DISTINCT alias) > 1)
SELECT alias, persona, n_alias, (SELECT count(*) FROM double d WHERE d.persona = p.persona) AS partidas_dobles
FROM people p WHERE n_alias > 1
