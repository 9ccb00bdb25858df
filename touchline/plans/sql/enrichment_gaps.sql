WITH blank AS (SELECT ' ' || chr(9) AS padding), names AS (
    SELECT 'teams' AS sheet, team, NULL AS player,
           (SELECT count(*) FROM teams AS t WHERE t.team = e.team) AS lines, count(*) AS events,
           (SELECT min(line_no) FROM teams AS t, blank
            WHERE lower(trim(t.team, padding)) = lower(trim(e.team, padding))) AS near_line
    FROM clean_events AS e
    GROUP BY team
    UNION ALL
    SELECT 'players', team, player,
           (SELECT count(*) FROM players AS p WHERE p.team = e.team AND p.player = e.player), count(*),
           (SELECT min(line_no) FROM players AS p, blank
            WHERE lower(trim(p.team, padding)) = lower(trim(e.team, padding))
              AND lower(trim(p.player, padding)) = lower(trim(e.player, padding)))
    FROM clean_events AS e
    WHERE player IS NOT NULL
    GROUP BY team, player
)
SELECT * REPLACE (CASE WHEN lines = 0 THEN near_line END AS near_line) FROM names WHERE lines != 1
