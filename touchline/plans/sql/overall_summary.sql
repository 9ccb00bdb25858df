WITH entries AS (
    SELECT 'teams' AS section, match_id, team, total_events::DOUBLE AS value FROM team_measures
    UNION ALL BY NAME
    SELECT 'players' AS section, 10 AS most, match_id, team, player, position, participation_total AS value
    FROM player_measures
    UNION ALL BY NAME
    SELECT 'intervals' AS section, 10 AS most, match_id, team, interval_start, events AS value FROM top_intervals
    UNION ALL BY NAME
    SELECT answer_type AS section, 1 AS most, match_id, team, player, interval_start, value FROM match_leaders
    UNION ALL BY NAME
    (UNPIVOT (SELECT COLUMNS(* EXCLUDE (scope, match_id))::DOUBLE FROM match_totals WHERE scope = 'all')
     ON COLUMNS(*) INTO NAME section VALUE value)
)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY value DESC, player, team, position, interval_start, match_id)
           AS place,
       match_id, team, player, position, interval_start, value
FROM entries
QUALIFY most IS NULL OR place <= most
UNION ALL
SELECT 'lineups', row_number() OVER (ORDER BY team, jersey_number, player, position, match_id) AS place,
       match_id, team, player, position, NULL, jersey_number
FROM lineup_entries
WHERE EXISTS (SELECT 1 FROM entries)
QUALIFY place <= 30
