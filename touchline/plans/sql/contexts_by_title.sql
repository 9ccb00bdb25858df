WITH labelled AS (
    SELECT match_id, candidate_id, snippet,
           coalesce(nullif(regexp_replace(coalesce(nullif(title, ''), nullif(source, ''), doc_id),
                                          '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), ''), 'documento') AS label,
           trim(regexp_replace(lower(label), '[^a-z0-9áéíóúüñç]+', ' ', 'g')) AS normal
    FROM offers_to_show JOIN clean_snippets USING (candidate_id)
), merged AS (
    SELECT match_id, min(candidate_id) AS first_id, first(label ORDER BY candidate_id) AS title, min(normal) AS n_title,
           first(snippet ORDER BY length(snippet) DESC, candidate_id) AS snippet
    FROM labelled
    GROUP BY match_id, coalesce(nullif(normal, ''), lower(label))
), fitted AS (
    SELECT *,
           (SELECT min(line_no) FROM catalog_entries
               WHERE kind = 'fallback' AND term != '' AND term = n_title) AS exact_line,
           (SELECT min(line_no) FROM catalog_entries
            WHERE kind = 'fallback' AND term != ''
              AND (contains(term, n_title) OR contains(n_title, term))) AS partial_line
    FROM merged
), sourced AS (
    SELECT *, CASE WHEN snippet != '' THEN 'snippet' WHEN exact_line IS NOT NULL THEN 'exact'
                   WHEN partial_line IS NOT NULL THEN 'partial' ELSE 'default' END AS origin
    FROM fitted LEFT JOIN catalog_entries ON line_no = coalesce(exact_line, partial_line)
)
SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY first_id)::INT AS place, title,
       CASE origin WHEN 'snippet' THEN snippet
                   WHEN 'default' THEN 'Documento contextual validado por el filtro RAG del partido.'
                   ELSE description END AS text,
       origin
FROM sourced
