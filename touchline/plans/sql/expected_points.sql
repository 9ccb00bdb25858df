WITH RECURSIVE shots AS (
    SELECT match_id, team, least(greatest(shot_xg, 0), 1) AS chance, row_number() OVER (PARTITION BY match_id, team) AS n
    FROM current_events
    WHERE event_type = 'shot' AND shot_xg IS NOT NULL
), scored (match_id, team, rival, n, goals, p) AS (
    SELECT match_id, team, rival, 0::BIGINT, 0, 1::DOUBLE FROM match_results
    UNION ALL
    SELECT s.match_id, s.team, rival, shots.n, goals + hit, sum(p * CASE hit WHEN 1 THEN chance ELSE 1 - chance END)
    FROM scored AS s JOIN shots ON (s.match_id, s.team, s.n + 1) = (shots.match_id, shots.team, shots.n),
         (VALUES (0), (1)) AS outcomes (hit)
    GROUP BY ALL
), finals AS (
    SELECT * FROM scored QUALIFY n = max(n) OVER (PARTITION BY match_id, team)
)
SELECT a.match_id, a.team, a.rival, a.n AS chances,
       sum(a.p * b.p * (a.goals > b.goals)::INT) AS p_win, sum(a.p * b.p * (a.goals = b.goals)::INT) AS p_draw,
       sum(a.p * b.p * (a.goals < b.goals)::INT) AS p_loss, 3 * p_win + p_draw AS expected_points
FROM finals AS a JOIN finals AS b ON a.match_id = b.match_id AND a.rival = b.team
GROUP BY a.match_id, a.team, a.rival, a.n
