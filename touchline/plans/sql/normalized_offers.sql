-- Offers with their normalised fields and the dictionary's aliases that they hold.
WITH fields AS MATERIALIZED (
    SELECT *, lower(concat(title, ' ', source, ' ', text, ' ', doc_id)) AS lowered,
           [trim(regexp_replace(lower(coalesce(field, '')), '[^a-z0-9áéíóúüñç]+', ' ', 'g'))
            FOR field IN [title, source, text, doc_id, lowered]] AS normal
    FROM offers
)
SELECT *, normal[1] AS n_title, normal[2] AS n_source, normal[3] AS n_text, normal[4] AS n_doc_id, normal[5] AS n_whole,
       (SELECT list(alias) FROM team_aliases
        WHERE CASE WHEN contains(normal[5], alias)
                   THEN regexp_matches(normal[5], '(^|[^a-z0-9])' || alias || '([^a-z0-9]|$)') END) AS mentioned
FROM fields
