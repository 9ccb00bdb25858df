SELECT team, player, count(x) AS events, any_value(position_group) AS sheet_group
FROM clean_events LEFT JOIN player_lines USING (team, player)
WHERE player IS NOT NULL
GROUP BY team, player
HAVING count(x) >= 20
