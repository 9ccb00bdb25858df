WITH scopes AS (
    SELECT *, CASE WHEN scope = 'all' THEN '' ELSE match_id END AS asked FROM match_totals WHERE match_id != ''
), answers AS (
    SELECT match_id AS asked, * EXCLUDE (match_id) FROM match_leaders WHERE match_id != ''
    UNION ALL
    (SELECT '', * EXCLUDE (match_id) FROM match_leaders
     QUALIFY row_number() OVER (PARTITION BY answer_type ORDER BY value DESC, player, team, interval_start) = 1)
    UNION ALL SELECT asked, 'total_shots', NULL, NULL, NULL, shots FROM scopes
    UNION ALL SELECT asked, 'total_fouls_committed', NULL, NULL, NULL, fouls_committed FROM scopes
    UNION ALL SELECT asked, 'total_goals', NULL, NULL, NULL, goals FROM scopes
    UNION ALL SELECT asked, 'full_match_summary', NULL, NULL, NULL, events FROM scopes
    UNION ALL SELECT asked, 'lineups', NULL, NULL, NULL,
                     (SELECT least(count(*), 30) FROM lineup_entries AS l WHERE asked IN ('', l.match_id)) FROM scopes
), questions AS (
    SELECT DISTINCT question_id, coalesce(match_id, '') AS asked, answer_type
    FROM match_questions JOIN route_questions USING (question_id)
)
SELECT question_id,
       CASE WHEN asked IN (SELECT asked FROM scopes) THEN answer_type ELSE 'no_metrics_found' END AS answer_type,
       team, player, interval_start, value
FROM questions LEFT JOIN answers USING (asked, answer_type)
