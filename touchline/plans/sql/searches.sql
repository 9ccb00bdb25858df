-- The searches to run.
SELECT query_id, query_text, coalesce(k, 4) AS k FROM search_queries
