WITH records AS (
    SELECT team, count(*) AS played, count(*) FILTER (goals > rival_goals) AS won,
           count(*) FILTER (goals = rival_goals) AS drawn, count(*) FILTER (goals < rival_goals) AS lost,
           sum(goals)::BIGINT AS goals_for, sum(rival_goals)::BIGINT AS goals_against, 3 * won + drawn AS points,
           round(sum(xg), 3)::DOUBLE AS xg_for
    FROM (SELECT team, xg, goals - own_goals + rival_own_goals AS goals,
                 rival_goals - rival_own_goals + own_goals AS rival_goals
          FROM match_results)
    GROUP BY team
)
SELECT team,
       row_number() OVER (ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team)::INT AS place,
       * EXCLUDE (team)
FROM records
