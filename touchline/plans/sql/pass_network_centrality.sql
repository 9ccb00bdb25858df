SELECT team, player, count(*) FILTER (passed) AS sent, count(*) FILTER (NOT passed) AS received
FROM (SELECT team, unnest([passer, recipient]) AS player, unnest([true, false]) AS passed FROM completed_links)
GROUP BY ALL
