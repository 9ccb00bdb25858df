-- The line of the squad sheet that counts for each player and team.
SELECT * FROM players QUALIFY line_no = min(line_no) OVER (PARTITION BY team, player)
