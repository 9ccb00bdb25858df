WITH RECURSIVE numbered AS (
    SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY candidate_id) AS n,
           format('[{}] {} ({}){}{}', n, coalesce(title, 'documento'), coalesce(source, 'desconocido'), chr(10),
                  replace(regexp_replace(coalesce(text, ''), '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'),
                          chr(10), ' ')
           ) AS piece
    FROM context_candidates
), packed (match_id, offered, taken, room, cut) AS (
    SELECT match_id, count(*), []::VARCHAR[], 1600::BIGINT, false FROM numbered GROUP BY match_id
    UNION ALL
    SELECT match_id, offered,
           list_append(taken, CASE WHEN length(piece) <= room THEN piece
                                   ELSE regexp_replace(left(piece, room), '[\s\pZ\x0b\x85]+$', '') || '...' END),
           room - length(piece), length(piece) > room
    FROM packed JOIN numbered USING (match_id)
    WHERE n = len(taken) + 1 AND (length(piece) <= room OR room > 120)
)
SELECT match_id, array_to_string(taken, chr(10) || chr(10)) AS block, len(taken) AS pieces, offered, cut
FROM packed
QUALIFY len(taken) = max(len(taken)) OVER (PARTITION BY match_id)
