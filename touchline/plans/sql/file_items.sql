-- Every element of an array file and every non-blank line of a lines file, with its position.
WITH files AS (
    SELECT file_path, regexp_replace(body, '^\s+', '') AS text FROM match_files WHERE file_path LIKE '%.json'
), items AS (
    SELECT file_path, text LIKE '[%' AS is_array,
           CASE WHEN NOT is_array THEN string_split(text, chr(10))
                WHEN json_valid(text) THEN json_extract(text, '$[*]')::VARCHAR[]
                ELSE [text] END AS items
    FROM files
)
SELECT *, CASE WHEN json_valid(item) THEN json_type(item) = 'OBJECT' ELSE false END AS is_event
FROM (SELECT file_path, is_array, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM items)
WHERE regexp_matches(item, '\S')
