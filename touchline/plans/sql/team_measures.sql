SELECT match_id, team,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'pass') AS passes,
       count(*) FILTER (completed_pass) AS successful_passes,
       count(*) FILTER (event_type = 'shot') AS shots,
       count(*) FILTER (goal) AS goals,
       round(sum(xg_amount), 3)::DOUBLE AS xg_total,
       count(*) FILTER (event_type = 'foul committed') AS fouls_committed,
       count(*) FILTER (event_type = 'foul won') AS fouls_won,
       count(*) FILTER (event_type = 'ball recovery') AS ball_recoveries,
       count(*) FILTER (event_type = 'pressure') AS pressures,
       count(*) FILTER (event_type = 'interception') AS interceptions,
       count(*) FILTER (event_type = 'clearance') AS clearances,
       count(*) FILTER (event_type = 'carry') AS carries,
       count(*) FILTER (event_type = 'dribble') AS dribbles,
       count(*) FILTER (event_type = 'dribble' AND dribble_outcome = 'complete') AS successful_dribbles,
       count(*) FILTER (x >= 80) AS final_third_events,
       count(*) FILTER (event_type IN ('pass', 'carry') AND end_x >= 80) AS attacking_third_entries,
       round(avg(x)::DECIMAL(38, 10), 2)::DOUBLE AS avg_event_x,
       round(sum(value_amount), 3)::DOUBLE AS event_value_total,
       round(sum(obv_amount), 3)::DOUBLE AS obv_total_net,
       coalesce((20000 * successful_passes + passes) // nullif(2 * passes, 0), 0) / 100 AS pass_success_rate
FROM valued_events
GROUP BY match_id, team
