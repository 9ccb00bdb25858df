WITH checked AS (
    SELECT file_path, any_value(is_array) AS is_array, count(*) AS items, min(position) FILTER (NOT is_event)
        AS first_bad
    FROM file_items
    GROUP BY file_path
)
SELECT file_path,
       regexp_replace(regexp_replace(file_path, '.*/', ''), '(.)\.[^.]+$', '\1') AS stem,
       CASE WHEN file_path NOT LIKE '%.json' THEN 'skipped'
            WHEN NOT regexp_matches(body, '\S') THEN 'blank'
            WHEN regexp_matches(body, '^\s*\[') THEN 'array'
            ELSE 'lines' END AS format,
       CASE WHEN format != 'skipped' THEN first_bad IS NULL END AS valid,
       CASE WHEN NOT is_array THEN first_bad::INT END AS first_bad_line,
       CASE WHEN valid THEN coalesce(items, 0) END AS events
FROM match_files LEFT JOIN checked USING (file_path)
