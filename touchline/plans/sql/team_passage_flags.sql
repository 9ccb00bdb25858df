WITH reasons AS (
    SELECT candidate_id,
           CASE WHEN contains(n_whole, 'tipo documento equipo') THEN 'type_marker'
                WHEN regexp_matches(lowered, '(^|[^\pL\pN_])equipo[\s\pZ]*[:=][\s\pZ]*[a-záéíóúüñç]') THEN 'team_field'
                WHEN n_title IN (SELECT alias FROM team_aliases) THEN 'title'
                WHEN len([alias FOR alias IN mentioned IF regexp_matches(
                    n_source || '|' || n_doc_id, '(^|[^a-z0-9])' || alias || '([^a-z0-9]|$)')]) > 0 THEN 'path'
           END AS reason
    FROM normalized_offers
)
SELECT candidate_id, reason IS NOT NULL AS is_team_passage, reason FROM reasons
