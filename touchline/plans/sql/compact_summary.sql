SELECT match_id,
       list(team ORDER BY rank) FILTER (rank <= 4) AS teams,
       coalesce((SELECT list(player ORDER BY rank) FROM top_players AS p
                 WHERE p.match_id = t.match_id AND rank <= 6), []) AS players,
       (SELECT list(format('{} {}-{}', team, interval_start, interval_end) ORDER BY rank) FROM top_intervals AS i
        WHERE i.match_id = t.match_id AND rank <= 5) AS intervals
FROM team_ranking AS t
GROUP BY match_id
