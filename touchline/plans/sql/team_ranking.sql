SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY total_events DESC, team)::INT AS rank,
       * EXCLUDE (match_id)
FROM team_measures
