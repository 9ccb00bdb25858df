SELECT match_id, team, player, position,
       count(*) AS participation_total,
       count(*) FILTER (event_type = 'pass') AS passes,
       count(*) FILTER (completed_pass) AS successful_passes,
       count(*) FILTER (event_type = 'shot') AS shots,
       count(*) FILTER (goal) AS goals,
       round(sum(xg_amount), 3)::DOUBLE AS xg_total,
       count(*) FILTER (event_type = 'pass' AND pass_shot_assist) AS shot_assists,
       count(*) FILTER (event_type = 'pass' AND pass_goal_assist) AS goal_assists,
       count(*) FILTER (event_type = 'ball recovery') AS ball_recoveries,
       count(*) FILTER (event_type = 'pressure') AS pressures,
       count(*) FILTER (event_type = 'interception') AS interceptions,
       count(*) FILTER (event_type = 'clearance') AS clearances,
       count(*) FILTER (event_type = 'dribble' AND dribble_outcome = 'complete') AS successful_dribbles,
       count(*) FILTER (event_type = 'foul committed') AS fouls_committed,
       count(*) FILTER (event_type = 'foul won') AS fouls_won,
       round(avg(x)::DECIMAL(38, 10), 2)::DOUBLE AS avg_event_x,
       round(sum(value_amount), 3)::DOUBLE AS game_contribution,
       round(sum(obv_amount), 3)::DOUBLE AS obv_total_net,
       coalesce((20000 * successful_passes + passes) // nullif(2 * passes, 0), 0) / 100 AS pass_success_rate
FROM valued_events
WHERE player IS NOT NULL
GROUP BY match_id, team, player, position
