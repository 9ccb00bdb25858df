SELECT query_id, rank, doc_id, source, title, score, text FROM search_hits JOIN chunk_documents USING (doc_id)
