WITH played AS (
    SELECT team, match_id, started_at,
           row_number() OVER (PARTITION BY team ORDER BY started_at, match_id)::INT AS match_no
    FROM (SELECT DISTINCT team, match_id, min(sent_at) OVER (PARTITION BY match_id) AS started_at FROM timed_events)
)
SELECT latest.team, latest.match_id, latest.match_no, latest.started_at,
       count(*) FILTER (event_type = 'shot') AS shots, count(*) FILTER (event_type = 'pressure') AS pressures,
       round(sum(xg_amount), 3)::DOUBLE AS xg,
       coalesce(100 * avg(completed_pass::INT) FILTER (event_type = 'pass'), 0) AS pass_success_rate
FROM played AS latest
JOIN played AS recent ON recent.team = latest.team AND latest.match_no - recent.match_no BETWEEN 0 AND 4
JOIN valued_events AS e ON e.team = recent.team AND e.match_id = recent.match_id
GROUP BY ALL
