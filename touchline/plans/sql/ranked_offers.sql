-- Offers with the team or the tier that decides their place.
WITH claimed AS (
    SELECT o.*,
           (SELECT min(team_no) FROM match_aliases AS a
            WHERE a.match_id = o.match_id
              AND (alias = n_title OR regexp_matches(n_source, phrase) OR regexp_matches(n_doc_id, phrase)
                   OR is_team_passage AND regexp_matches(n_text, phrase))) AS team_no
    FROM normalized_offers AS o JOIN team_passage_flags USING (candidate_id)
)
SELECT *, (SELECT min(tier) FROM guide_tiers WHERE team_no IS NULL AND contains(n_title || ' ' || n_text, term)) AS tier
FROM claimed
