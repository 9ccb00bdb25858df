-- use team_name_searches for searches
-- use chunks_as_offers for offers
WITH own AS (
    SELECT DISTINCT team, doc_id, source
    FROM (SELECT doc_id, source, unnest(mentioned) AS alias FROM normalized_offers)
    JOIN team_alias_expansion USING (alias)
), found AS (
    SELECT query_id AS team, rank, own.team IS NOT NULL AS is_own, mentioned IS NOT NULL OR is_team_passage AS on_a_club
    FROM search_hits AS h JOIN normalized_offers USING (doc_id) JOIN team_passage_flags USING (candidate_id)
    LEFT JOIN own ON own.team = query_id AND own.doc_id = h.doc_id
), counted AS (
    SELECT team, count(DISTINCT match_id) AS matches,
           (SELECT count(DISTINCT source) FROM own WHERE own.team = e.team) AS notes,
           (SELECT count(*) FROM own WHERE own.team = e.team) AS passages,
           (SELECT count(*) FROM found WHERE found.team = e.team) AS hits,
           (SELECT count(*) FROM found WHERE found.team = e.team AND is_own) AS own_hits,
           (SELECT count(*) FROM found WHERE found.team = e.team AND on_a_club AND NOT is_own) AS foreign_hits,
           (SELECT min(rank) FROM found WHERE found.team = e.team AND is_own) AS first_own_rank
    FROM clean_events AS e
    WHERE team != ''
    GROUP BY team
)
SELECT *, CASE WHEN team NOT IN (SELECT team FROM team_alias_expansion WHERE in_dictionary) THEN 'no_alias'
               WHEN passages = 0 THEN 'no_notes' WHEN own_hits = 0 THEN 'not_retrieved' ELSE 'ok' END AS status
FROM counted
