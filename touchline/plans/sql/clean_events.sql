SELECT
    message_id, trim(id, ' ') AS event_id, trim(match_id, ' ') AS match_id, index AS event_index,
    period, timestamp, minute, second,
    lower(trim(e.type.name, ' ')) AS event_type, trim(e.type.name, ' ') AS event_type_raw, possession,
    e.possession_team.id AS possession_team_id, trim(e.possession_team.name, ' ') AS possession_team,
    trim(e.play_pattern.name, ' ') AS play_pattern,
    e.team.id AS team_id, trim(e.team.name, ' ') AS team,
    e.player.id AS player_id, trim(e.player.name, ' ') AS player,
    e.position.id AS position_id, trim(e.position.name, ' ') AS position,
    location[1] AS x, location[2] AS y,
    coalesce(pass.end_location, carry.end_location, shot.end_location)[1] AS end_x,
    coalesce(pass.end_location, carry.end_location, shot.end_location)[2] AS end_y,
    CASE WHEN x IS NULL THEN 'unknown' WHEN x < 40 THEN 'defensive_third' WHEN x < 80 THEN 'middle_third'
         ELSE 'final_third' END AS location_zone,
    duration,
    lower(trim(pass.outcome.name, ' ')) AS pass_outcome, trim(pass.height.name, ' ') AS pass_height,
    trim(pass.type.name, ' ') AS pass_type, trim(pass.recipient.name, ' ') AS pass_recipient,
    pass.length AS pass_length, pass.angle AS pass_angle,
    pass.shot_assist IS TRUE AS pass_shot_assist, pass.goal_assist IS TRUE AS pass_goal_assist,
    shot.xg AS shot_xg, lower(trim(shot.outcome.name, ' ')) AS shot_outcome,
    trim(shot.body_part.name, ' ') AS shot_body_part, trim(shot.type.name, ' ') AS shot_type,
    lower(trim(dribble.outcome.name, ' ')) AS dribble_outcome,
    trim(duel.type.name, ' ') AS duel_type, trim(duel.outcome.name, ' ') AS duel_outcome,
    trim(foul_committed.card.name, ' ') AS foul_card,
    trim(interception.outcome.name, ' ') AS interception_outcome,
    trim(ball_receipt.outcome.name, ' ') AS ball_receipt_outcome,
    trim(goalkeeper.type.name, ' ') AS keeper_type, trim(goalkeeper.outcome.name, ' ') AS keeper_outcome,
    obv_total_net
FROM decoded_events AS e
WHERE id IS NOT NULL AND e.match_id IS NOT NULL AND e.team.name IS NOT NULL AND e.type.name IS NOT NULL
  AND minute BETWEEN 0 AND 130
