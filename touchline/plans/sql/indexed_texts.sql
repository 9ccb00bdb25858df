-- The texts that the index is built from.
SELECT doc_id, text FROM chunk_documents
