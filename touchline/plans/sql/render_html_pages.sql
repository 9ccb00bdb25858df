SELECT comment_id,
       array_to_string([CASE c WHEN '&' THEN '&amp;' WHEN '<' THEN '&lt;' WHEN '>' THEN '&gt;' WHEN '"' THEN '&quot;'
                               WHEN '''' THEN '&#x27;' WHEN chr(10) THEN '<br>' || c ELSE c END
                        FOR c IN string_split(coalesce(body, ''), '')], '') AS html_body,
       strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%dT%H:%M:%SZ') AS generated
FROM draft_comments
