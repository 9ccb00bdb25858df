-- use match_searches for searches
-- use retrieved_offers for offers
-- use method_terms for generic_terms
SELECT match_id, doc_id,
       row_number() OVER (PARTITION BY match_id ORDER BY team_no, tier, round(score, 6) DESC, title, candidate_id)::INT
           AS place,
       query_no, title, score
FROM ranked_offers JOIN admit_contexts USING (candidate_id, match_id)
WHERE kept
