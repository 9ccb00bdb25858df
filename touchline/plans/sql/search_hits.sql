-- The best texts for each search.
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id)::INT AS rank, doc_id, score
FROM search_scores
QUALIFY rank <= k
