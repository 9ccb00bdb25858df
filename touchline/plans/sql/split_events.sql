-- Current events, marked by whether their match belongs to the training period.
SELECT *, min(sent_at) OVER (PARTITION BY match_id) < TIMESTAMPTZ '2026-03-01 00:00:00+00' AS is_train
FROM current_events
