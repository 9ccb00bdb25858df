WITH headed AS (
    SELECT file_name, replace(file_name[:-4], '_', ' ') AS name,
           list_filter(regexp_split_to_array(body, '\r\n|\r|\n'), lambda line: line LIKE '#%')[1] AS heading_line,
           nullif(regexp_replace(trim(heading_line, '# '), '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), '')
               AS heading
    FROM context_docs
    WHERE file_name LIKE '%.md'
)
SELECT file_name,
       coalesce(heading, array_to_string(
           [CASE WHEN regexp_matches(name[i - 1], '\pL') THEN lower(name[i]) ELSE upper(name[i]) END
            FOR i IN range(1, length(name) + 1)], '')) AS title,
       heading IS NOT NULL AS from_heading
FROM headed
