-- The line of the club sheet that counts for each team.
SELECT * FROM teams QUALIFY line_no = min(line_no) OVER (PARTITION BY team)
