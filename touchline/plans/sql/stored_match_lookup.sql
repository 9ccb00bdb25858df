SELECT requested,
       (SELECT count(*) FROM team_measures WHERE requested IN ('', match_id)) AS team_rows,
       (SELECT count(*) FROM player_measures WHERE requested IN ('', match_id)) AS player_rows,
       (SELECT count(*) FROM backfill_intensity WHERE requested IN ('', match_id)) AS interval_rows,
       (SELECT count(*) FROM lineup_entries WHERE requested IN ('', match_id)) AS lineup_rows
FROM (SELECT DISTINCT coalesce(match_id, '') AS requested FROM match_questions)
