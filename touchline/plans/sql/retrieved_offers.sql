-- The hits of each match's searches, in the place of the offered passages.
SELECT row_number() OVER (ORDER BY match_id, query_no, rank) AS candidate_id, match_id, query_no,
       doc_id, source, title, text, score
FROM context_queries JOIN search_hits ON query_id = query_text JOIN chunk_documents USING (doc_id)
