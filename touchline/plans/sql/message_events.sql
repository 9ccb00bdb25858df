-- Messages decoded into the fields that the metrics read.
SELECT
    message_id,
    sent_at,
    sent IS NOT NULL AS is_object,
    CASE WHEN json_type(sent, 'index') LIKE '%BIGINT' THEN try_cast(sent ->> 'index' AS INT) END AS index,
    CASE WHEN json_type(sent, 'minute') LIKE '%BIGINT' THEN try_cast(sent ->> 'minute' AS INT) END AS minute,
    CASE WHEN json_type(sent, 'obv_total_net') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (sent ->> 'obv_total_net')::DOUBLE END AS obv_total_net,
    unnest(json_transform(sent, replace('{
        "id": "VARCHAR", "match_id": "VARCHAR", "period": "INT", "timestamp": "VARCHAR", "second": "INT",
        "type": @, "possession": "INT", "possession_team": @, "play_pattern": @,
        "team": @, "player": @, "position": @, "location": ["DOUBLE"], "duration": "DOUBLE",
        "tactics": {"formation": "INT", "lineup": [{"player": @, "position": @, "jersey_number": "INT"}]},
        "pass": {"recipient": @, "length": "DOUBLE", "angle": "DOUBLE", "height": @, "end_location": ["DOUBLE"],
                 "type": @, "outcome": @, "shot_assist": "BOOLEAN", "goal_assist": "BOOLEAN"},
        "shot": {"xg": "DOUBLE", "end_location": ["DOUBLE"], "outcome": @, "body_part": @, "type": @},
        "carry": {"end_location": ["DOUBLE"]}, "dribble": {"outcome": @}, "duel": {"type": @, "outcome": @},
        "foul_committed": {"card": @}, "interception": {"outcome": @}, "ball_receipt": {"outcome": @},
        "goalkeeper": {"type": @, "outcome": @}
    }', '@', '{"id": "INT", "name": "VARCHAR"}')))
FROM message_objects
