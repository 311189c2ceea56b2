WITH RECURSIVE named AS (
    SELECT side, id, lower(trim(manufacturer, ' ')) AS name FROM records WHERE trim(manufacturer, ' ') != ''
),
named_units AS (SELECT * FROM units JOIN named USING (side, id)),
votes AS (
    SELECT a.name, b.name AS choice
    FROM named_units a JOIN named_units b USING (token)
    WHERE a.side != b.side OR a.id != b.id
    GROUP BY a.side, a.id, a.name, b.side, b.id, b.name
    HAVING round(sum(a.unit * b.unit), 9) >= 0.3
),
voters AS (
    SELECT name, count(*) AS n_records, (SELECT count(*) FROM votes v WHERE v.name = n.name) AS n_votes
    FROM named n
    GROUP BY name
),
aliases AS (
    SELECT a.name, b.name AS alias_of
    FROM votes v JOIN voters a ON a.name = v.name JOIN voters b ON b.name = v.choice
    WHERE b.n_records > a.n_records
    GROUP BY a.name, b.name, a.n_votes
    HAVING 2 * count(*) > a.n_votes
),
chains(name, canonical) AS (
    SELECT name, name FROM voters
    UNION
    SELECT c.name, a.alias_of FROM chains c JOIN aliases a ON a.name = c.canonical
)
SELECT name, n_records, n_votes, alias_of, canonical
FROM voters JOIN chains USING (name) LEFT JOIN aliases USING (name)
WHERE canonical NOT IN (SELECT name FROM aliases)
