WITH RECURSIVE seen AS (
    SELECT team, player, player_id, count(*) AS events, min(message_id) AS node
    FROM clean_events
    WHERE player != ''
    GROUP BY ALL
), links AS (
    SELECT a.node, b.node AS other
    FROM seen AS a JOIN seen AS b ON a.player_id = b.player_id OR a.team = b.team AND lower(a.player) = lower(b.player)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other
)
SELECT team, player, player_id, events, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       first(player) OVER (PARTITION BY group_id ORDER BY events DESC, player) AS main_name
FROM seen JOIN (SELECT node, min(other) AS group_id FROM reached GROUP BY node) USING (node)
