WITH measures AS (
    SELECT message_id, json_type(sent, 'obv_total_net') AS kind, sent ->> 'obv_total_net' AS text,
           CASE WHEN regexp_full_match(trim(text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(text AS DOUBLE) END AS parsed,
           CASE WHEN isfinite(parsed) THEN parsed END AS value
    FROM message_objects
    WHERE sent IS NOT NULL
)
SELECT message_id, value IS NOT NULL AS is_numeric, coalesce(value, 0) AS number,
       coalesce(rtrim(rtrim(round(value::DECIMAL(38, 12), 3)::VARCHAR, '0'), '.'),
                CASE WHEN kind = 'VARCHAR' THEN text END) AS shown
FROM measures
