-- Every element of every Starting XI lineup.
SELECT trim(match_id, ' ') AS match_id, e.team.id AS team_id, trim(e.team.name, ' ') AS team,
       tactics.formation AS formation,
       entry.player.id AS player_id, trim(entry.player.name, ' ') AS player,
       entry.position.id AS position_id, trim(entry.position.name, ' ') AS position,
       entry.jersey_number AS jersey_number
FROM (SELECT *,
       unnest(tactics.lineup) AS entry FROM decoded_events WHERE lower(trim(type.name, ' ')) = 'starting xi') AS e
