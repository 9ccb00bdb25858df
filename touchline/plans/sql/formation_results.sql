SELECT formation, rival_formation, count(*) AS sides,
       count(*) FILTER (goals > rival_goals) AS won, count(*) FILTER (goals = rival_goals) AS drawn,
       round(sum(xg), 3)::DOUBLE AS xg_for, round(sum(rival_xg), 3)::DOUBLE AS xg_against
FROM match_results
GROUP BY ALL
