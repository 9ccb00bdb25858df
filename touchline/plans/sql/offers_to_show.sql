-- The passages from which a report's contexts are chosen.
SELECT * FROM context_candidates
