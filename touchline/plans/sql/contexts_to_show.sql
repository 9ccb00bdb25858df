-- Each match's retrieved contexts in their order, in the place of the offered passages.
SELECT row_number() OVER (ORDER BY match_id, place) AS candidate_id, match_id, chunk_documents.*
FROM match_contexts JOIN chunk_documents USING (doc_id)
