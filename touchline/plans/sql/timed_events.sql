-- Valued events with the fields of the archive that only the analyses need.
SELECT v.*, sent_at, trim(e.shot.key_pass_id, ' ') AS key_pass_id, e.tactics.formation AS formation,
       CASE event_type WHEN 'pass' THEN e.pass.end_location WHEN 'carry' THEN e.carry.end_location END AS own_end,
       60::BIGINT * v.minute + v.second AS clock
FROM valued_events AS v JOIN match_events AS e USING (message_id)
