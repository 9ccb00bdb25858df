-- The benchmark texts, in the place of the saved searches.
SELECT item_id AS query_id, text AS query_text, 4 AS k FROM benchmark
