-- The glossary line that counts for each kind and term.
SELECT kind, CASE WHEN kind = 'event_type' THEN lower(term) ELSE term END AS looked_up, description, line_no
FROM catalog_entries
QUALIFY line_no = min(line_no) OVER (PARTITION BY kind, looked_up)
