WITH names AS (
    SELECT match_id, list(lower(name)) AS names
    FROM (SELECT match_id, unnest([team, player]) AS name FROM match_leaders WHERE answer_type LIKE 'top%')
    WHERE name != ''
    GROUP BY match_id
), comments AS (
    SELECT *, regexp_replace(coalesce(body, ''), '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS text
    FROM draft_comments
)
SELECT comment_id,
       CASE WHEN length(text) < 350 THEN 'too_short'
            WHEN regexp_matches(lower(text), 'el contexto proporcionado|no se proporciona suficiente información'
                || '|en cuanto a la pregunta específica|algunas posibles preguntas|en resumen, el informe proporciona')
                THEN 'boilerplate'
            WHEN NOT regexp_matches(text, '\p{Nd}') THEN 'no_figure'
            WHEN len([name FOR name IN names IF contains(lower(text), name)]) = 0 THEN 'no_name'
            ELSE 'accepted' END AS verdict
FROM comments LEFT JOIN names USING (match_id)
