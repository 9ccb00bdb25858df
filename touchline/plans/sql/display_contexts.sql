WITH merged AS (
    SELECT match_id, title, text,
           trim(regexp_replace(lower(title), '[^a-z0-9áéíóúüñç]+', ' ', 'g')) AS n_title,
           trim(regexp_replace(lower(coalesce(text, '')), '[^a-z0-9áéíóúüñç]+', ' ', 'g')) AS n_text,
           n_title IN (SELECT alias FROM team_aliases) AS titled_as_club
    FROM contexts_by_title
), claimed AS (
    SELECT *, (SELECT min(team_no) FROM match_aliases AS a
               WHERE a.match_id = merged.match_id
                 AND (regexp_matches(n_title, phrase) OR titled_as_club AND regexp_matches(n_text, phrase))) AS team_no
    FROM merged
), tiered AS (
    SELECT *, (SELECT min(tier) FROM guide_tiers
        WHERE team_no IS NULL AND contains(n_title || ' ' || n_text, term)) AS tier
    FROM claimed
)
SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY team_no, tier, title)::INT AS place, title,
       CASE WHEN length(text) > 500 THEN regexp_replace(left(text, 500), '[\s\pZ]+$', '') || '...'
            ELSE text END AS text,
       (length(tiered.text) > 500) IS TRUE AS truncated
FROM tiered
QUALIFY place <= 5
