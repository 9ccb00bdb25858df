-- The cosine of every search with every text that shares a term with it.
WITH terms AS (
    SELECT query_id, k,
           unnest(words || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]) AS term
    FROM (SELECT *, regexp_extract_all(lower(replace(query_text, 'İ', 'i̇')), '[\pL\pN_]{2,}') AS words FROM searches)
), vectors AS (
    SELECT query_id, k, term, sum(idf) / sqrt(sum(sum(idf) ^ 2) OVER (PARTITION BY query_id)) AS query_weight
    FROM terms JOIN index_vocabulary USING (term)
    GROUP BY query_id, k, term
)
SELECT query_id, k, doc_id, sum(query_weight * weight) AS score
FROM vectors JOIN build_text_index USING (term)
GROUP BY ALL
