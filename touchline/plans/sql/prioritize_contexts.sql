SELECT candidate_id, match_id, team_no, tier,
       row_number() OVER (PARTITION BY match_id
                          ORDER BY team_no, tier, coalesce(score, 0) DESC, coalesce(title, ''), candidate_id)::INT
                              AS place
FROM ranked_offers
