WITH lines AS (
    SELECT file_name, generate_subscripts(parts, 1) AS line_no,
           regexp_replace(unnest(parts), '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS line
    FROM (SELECT *, regexp_split_to_array(body, '\r\n|\r|\n') AS parts FROM context_docs WHERE file_name LIKE '%.md')
), marked AS (
    SELECT *, count(*) FILTER (line = '') OVER (PARTITION BY file_name ORDER BY line_no) AS paragraph,
           regexp_matches(lower(line), '^(tipo[_ ]documento|equipo|categor[ií]a|fuente|source|tags):') AS prefixed,
           regexp_matches(lower(line), '^(tipo[_ ]documento|equipo =|[a-záéíóúüñ_ -]{2,30}[\s\pZ]*[:=].)') AS field
    FROM lines
), paragraphs AS (
    SELECT file_name, paragraph, bool_and(prefixed OR field) AS only_metadata,
           lower(string_agg(line, ' ' ORDER BY line_no)) AS original,
           string_agg(line, ' ' ORDER BY line_no) FILTER (NOT prefixed AND line NOT LIKE '#%') AS content
    FROM marked
    WHERE line != ''
    GROUP BY ALL
)
SELECT file_name[:-4] || '_' || row_number() OVER (PARTITION BY file_name ORDER BY paragraph) AS doc_id,
       file_name AS source, title, regexp_replace(content, '[\s\pZ\x0b\x85]+', ' ', 'g') AS text
FROM paragraphs JOIN document_titles USING (file_name)
WHERE content IS NOT NULL AND NOT only_metadata
  AND (len(regexp_extract_all(original, '[\pL\pN_]+')) > 3 OR regexp_matches(original, 'xg|obv|spark|kafka'))
