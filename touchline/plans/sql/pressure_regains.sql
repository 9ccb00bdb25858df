WITH pressed AS (
    SELECT team, location_zone AS zone,
           EXISTS (SELECT 1 FROM current_events AS w
                   WHERE w.event_type IN ('ball recovery', 'interception') AND w.match_id = p.match_id
                     AND w.team = p.team
                     AND w.period = p.period AND w.clock - p.clock BETWEEN 0 AND 5) AS succeeds
    FROM current_events AS p
    WHERE event_type = 'pressure'
)
SELECT team, zone, count(*) AS pressures, count(*) FILTER (succeeds) AS regains, regains / pressures AS regain_rate
FROM pressed
GROUP BY team, zone
