WITH measures AS (
    SELECT match_id, team, coalesce(COLUMNS(* EXCLUDE (match_id, team))::DOUBLE, 0) AS '\0' FROM team_measures
)
SELECT match_id, team, metric, value, description
FROM (UNPIVOT measures ON COLUMNS(* EXCLUDE (match_id, team)) INTO NAME metric VALUE value)
LEFT JOIN glossary_lines ON kind = 'metric' AND looked_up = metric
