SELECT message_id,
       format('match={} index={} minute={} type={} team={} player={}',
              coalesce(match_id, 'None'), coalesce(index::VARCHAR, 'None'), coalesce(minute::VARCHAR, 'None'),
              coalesce(type.name, ''), coalesce(team.name, ''), coalesce(nullif(player.name, ''), '-')) AS line
FROM match_events
