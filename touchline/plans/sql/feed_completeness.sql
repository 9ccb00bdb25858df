WITH arrived AS (
    SELECT * REPLACE (trim(match_id, ' ') AS match_id),
           max(sent_at) OVER (PARTITION BY trim(match_id, ' ') ORDER BY message_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM match_events
    WHERE match_id IS NOT NULL
)
SELECT match_id, count(*) AS messages,
       count(id) - count(DISTINCT trim(id, ' ')) AS repeats,
       greatest(max(index), 0) - count(DISTINCT index) FILTER (index >= 1) AS missing_indexes,
       count(*) FILTER (latest_before - sent_at > INTERVAL 10 MINUTES) AS late,
       count(DISTINCT trim(team.name, ' '))
           FILTER (lower(trim(type.name, ' ')) = 'starting xi' AND len(tactics.lineup) > 0) AS lineup_teams,
       count(*) - count(player.name) AS no_player,
       count(*) - count(location[1]) AS no_x,
       count(*) - count(obv_total_net) AS no_obv
FROM arrived
GROUP BY match_id
