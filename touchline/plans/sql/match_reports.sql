-- use match_searches for searches
-- use retrieved_offers for offers
-- use method_terms for generic_terms
-- use contexts_to_show for offers_to_show
SELECT match_id, status, 'report_' || match_id || '.md' AS markdown_file, 'report_' || match_id || '.html' AS html_file,
       CASE WHEN status != 'ok' THEN 0 WHEN match_id IN (SELECT match_id
       FROM lineup_sheet) THEN 9 ELSE 8 END AS sections,
       (SELECT count(*) FROM report_metric_lines AS l WHERE l.match_id = m.match_id)::INT AS metric_lines,
       (SELECT count(*) FROM display_contexts AS c WHERE c.match_id = m.match_id)::INT AS context_lines,
       (SELECT last(comment_id ORDER BY created_at, comment_id)
        FROM draft_comments AS d JOIN comment_quality_gate USING (comment_id)
        WHERE d.match_id = m.match_id AND verdict = 'accepted' AND status = 'ok') AS comment_id
FROM match_summary AS m
