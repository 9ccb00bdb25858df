-- use whole_documents for indexed_texts
-- use benchmark_searches for searches
SELECT query_id AS item_id, rank, doc_id, score FROM search_hits
