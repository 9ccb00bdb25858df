SELECT doc_id, term, term_count,
       term_count * idf / sqrt(sum((term_count * idf) ^ 2) OVER (PARTITION BY doc_id)) AS weight
FROM text_terms JOIN index_vocabulary USING (term)
