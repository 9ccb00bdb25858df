WITH notes AS MATERIALIZED (
    SELECT file_name, regexp_replace(lower(body), '[^a-z0-9áéíóúüñç]+', ' ', 'g') AS text FROM context_docs
)
SELECT file_name, canonical, alias
FROM notes, team_aliases
WHERE CASE WHEN contains(text, alias) THEN regexp_matches(text, '(^|[^a-z0-9])' || alias || '([^a-z0-9]|$)') END
