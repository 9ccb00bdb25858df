SELECT team, count(*) AS played, count(*) FILTER (goals > rival_goals) AS won,
       count(*) FILTER (goals < rival_goals) AS lost
FROM match_results
GROUP BY team
