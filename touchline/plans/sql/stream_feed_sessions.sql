WITH marked AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY message_key ORDER BY sent_at) > INTERVAL 15 MINUTES AS opens
    FROM topic_messages
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY message_key ORDER BY sent_at) AS session FROM marked
)
SELECT message_key, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS messages
FROM numbered
GROUP BY message_key, session
