-- How often each word and word pair occurs in each indexed text.
SELECT doc_id, term, count(*) AS term_count
FROM (
    SELECT doc_id, unnest(words || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]) AS term
    FROM (SELECT doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '[\pL\pN_]{2,}') AS words
          FROM indexed_texts)
)
GROUP BY ALL
