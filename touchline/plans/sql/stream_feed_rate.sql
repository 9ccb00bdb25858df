SELECT to_timestamp((epoch_us(sent_at) // 300000000 - steps_back) * 300) AS window_start, message_key,
       count(*) AS messages, count(*) FILTER (sent IS NULL) AS broken,
       sum(coalesce(length(payload), 0))::BIGINT AS characters
FROM (SELECT *, unnest([0, 1]) AS steps_back FROM message_objects)
GROUP BY ALL
