-- Every chunk of the notes, in the place of the offered passages.
SELECT doc_id AS candidate_id, doc_id, source, title, text FROM chunk_documents
