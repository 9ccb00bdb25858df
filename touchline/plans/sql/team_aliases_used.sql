-- The aliases of every team that has events or is listed in a lineup.
WITH names AS (
    SELECT DISTINCT team, trim(regexp_replace(lower(team), '[^a-z0-9áéíóúüñç]+', ' ', 'g')) AS name
    FROM match_teams
    WHERE name != ''
)
SELECT team, name AS alias FROM names
UNION
SELECT team, sibling.alias
FROM names, team_aliases AS fitting JOIN team_aliases AS sibling USING (canonical)
WHERE contains(name, fitting.alias) AND regexp_matches(name, '(^|[^a-z0-9])' || fitting.alias || '([^a-z0-9]|$)')
   OR contains(fitting.alias, name) AND regexp_matches(fitting.alias, '(^|[^a-z0-9])' || name || '([^a-z0-9]|$)')
