SELECT message_id, event_value,
       (event_type = 'pass')::INT AS is_pass,
       completed_pass::INT AS is_successful_pass,
       (event_type = 'shot')::INT AS is_shot,
       goal::INT AS is_goal,
       (event_type = 'foul committed')::INT AS is_foul_committed,
       (event_type = 'foul won')::INT AS is_foul_won,
       (event_type = 'ball recovery')::INT AS is_ball_recovery,
       (event_type = 'pressure')::INT AS is_pressure,
       (event_type = 'interception')::INT AS is_interception,
       (event_type = 'clearance')::INT AS is_clearance,
       (event_type = 'carry')::INT AS is_carry,
       (event_type = 'dribble')::INT AS is_dribble,
       ((event_type = 'dribble' AND dribble_outcome = 'complete') IS TRUE)::INT AS is_successful_dribble,
       (event_type = 'duel')::INT AS is_duel,
       ((x >= 80) IS TRUE)::INT AS is_final_third_event,
       ((event_type IN ('pass', 'carry') AND end_x >= 80) IS TRUE)::INT AS is_attacking_third_entry,
       (event_type = 'pass' AND pass_shot_assist)::INT AS is_shot_assist,
       (event_type = 'pass' AND pass_goal_assist)::INT AS is_goal_assist
FROM valued_events
