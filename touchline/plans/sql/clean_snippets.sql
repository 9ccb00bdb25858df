WITH lines AS (
    SELECT candidate_id, generate_subscripts(parts, 1) AS line_no,
           trim(regexp_replace(unnest(parts), '[\s\pZ\x0b\x85]+', ' ', 'g')) AS line
    FROM (SELECT *, regexp_split_to_array(coalesce(text, ''), '[\r\n]') AS parts FROM offers_to_show)
), checked AS (
    SELECT *, trim(regexp_replace(lower(line), '[^a-z0-9áéíóúüñç]+', ' ', 'g')) AS normal,
           line = '' OR line LIKE '#%' AND len(string_split(normal, ' ')) <= 5 OR contains(normal, 'tipo documento')
               OR regexp_matches(lower(line), '^equipo ?[:=]') AS dropped
    FROM lines
)
SELECT candidate_id, coalesce(string_agg(line, ' ' ORDER BY line_no) FILTER (NOT dropped), '') AS snippet
FROM checked
GROUP BY candidate_id
