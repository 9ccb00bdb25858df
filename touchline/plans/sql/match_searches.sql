-- The searches for match context, in the place of the saved searches.
SELECT DISTINCT query_text AS query_id, query_text, 5 AS k FROM context_queries
