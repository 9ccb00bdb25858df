SELECT s.message_id AS shot_message, p.message_id AS pass_message, s.match_id, s.team,
       s.player AS shooter, p.player AS passer, s.shot_xg AS xg, s.goal AS is_goal
FROM timed_events AS s JOIN timed_events AS p ON s.match_id = p.match_id AND s.key_pass_id = p.event_id
WHERE s.event_type = 'shot' AND p.event_type = 'pass' AND abs(epoch_us(s.sent_at) - epoch_us(p.sent_at)) <= 600000000
