-- One row per completed pass between two named players.
SELECT team, player AS passer, pass_recipient AS recipient
FROM valued_events
WHERE completed_pass AND player IS NOT NULL AND pass_recipient IS NOT NULL
