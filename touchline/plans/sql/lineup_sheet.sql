SELECT match_id,
       row_number() OVER (PARTITION BY match_id ORDER BY team, jersey_number, player, position, formation)::INT
           AS place,
       team, formation, jersey_number, player, position
FROM lineup_entries
WHERE match_id IS NOT NULL
QUALIFY place <= 30
