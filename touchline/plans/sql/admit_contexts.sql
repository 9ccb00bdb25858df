WITH checked AS (
    SELECT candidate_id, match_id,
           coalesce(nullif(doc_id, ''), nullif(source, ''), nullif(title, ''), left(text, 80), '') AS identity,
           CASE WHEN EXISTS (SELECT 1 FROM match_aliases AS a
                             WHERE a.match_id = o.match_id AND list_contains(mentioned, alias)) THEN 'own_team'
                WHEN mentioned IS NOT NULL THEN 'other_team'
                WHEN is_team_passage THEN 'team_passage'
                WHEN EXISTS (SELECT 1 FROM generic_terms WHERE contains(n_whole, term)) THEN 'generic'
                ELSE 'off_topic' END AS verdict
    FROM normalized_offers AS o JOIN team_passage_flags USING (candidate_id)
)
SELECT candidate_id, match_id, verdict,
       candidate_id IN (SELECT min(candidate_id) FROM checked
                        WHERE verdict IN ('own_team', 'generic') GROUP BY match_id, identity) AS kept
FROM checked
