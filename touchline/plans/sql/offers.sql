-- The passages offered for each match.
SELECT * FROM context_candidates
