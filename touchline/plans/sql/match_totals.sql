SELECT CASE WHEN grouping(m.match_id) = 1 THEN 'all' ELSE 'match' END AS scope,
       coalesce(m.match_id, 'latest_available') AS match_id,
       sum(total_events)::BIGINT AS events, sum(passes)::BIGINT AS passes,
       sum(successful_passes)::BIGINT AS successful_passes, sum(shots)::BIGINT AS shots, sum(goals)::BIGINT AS goals,
       round(sum(xg_total), 3) AS xg_total, sum(fouls_committed)::BIGINT AS fouls_committed,
       sum(ball_recoveries)::BIGINT AS ball_recoveries, sum(pressures)::BIGINT AS pressures,
       round(sum(obv_total_net), 3) AS obv_total_net
FROM team_measures AS m
GROUP BY ROLLUP (m.match_id)
HAVING count(*) > 0
