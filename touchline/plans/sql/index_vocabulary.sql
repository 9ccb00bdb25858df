SELECT term, count(*) AS chunks, sum(term_count)::BIGINT AS occurrences,
       ln((1 + (SELECT count(*) FROM indexed_texts)) / (1 + count(*))) + 1 AS idf
FROM text_terms
GROUP BY term
