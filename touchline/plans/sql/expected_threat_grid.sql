WITH RECURSIVE moves AS (
    SELECT least(greatest(floor(x / 10), 0), 11) * 8 + least(greatest(floor(y / 10), 0), 7) AS cell, goal,
           CASE WHEN event_type = 'carry' OR completed_pass
                THEN least(greatest(floor(own_end[1] / 10), 0), 11) * 8 + least(greatest(floor(own_end[2] / 10), 0), 7)
           END::INT AS reached
    FROM timed_events
    WHERE x + y IS NOT NULL AND (event_type = 'shot' OR own_end[1] + own_end[2] IS NOT NULL)
), cells AS (
    SELECT cell::INT AS cell, count(goal) AS actions, count(*) FILTER (goal) AS goals, list(reached) AS reached
    FROM range(96) AS grid (cell) LEFT JOIN moves USING (cell)
    GROUP BY ALL
), updates (step, threats) AS (
    SELECT 0, [0::DOUBLE FOR cell IN range(96)]
    UNION ALL
    SELECT step + 1,
           list((goals + coalesce(list_sum([threats[r + 1] FOR r IN reached]), 0)) / greatest(actions, 1) ORDER BY cell)
    FROM updates, cells
    WHERE step < 10
    GROUP BY step
)
SELECT cell // 8 AS cell_x, cell % 8 AS cell_y, actions, goals, threats[cell + 1] AS threat
FROM cells, updates
WHERE step = 10
