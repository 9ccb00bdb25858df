-- Clean events with what the metrics add up. Amounts are decimals, so that their sums are exact.
SELECT *,
       coalesce(obv_total_net, shot_xg,
                CASE event_type WHEN 'ball recovery' THEN 0.10 WHEN 'interception' THEN 0.15
                                WHEN 'foul committed' THEN -0.05 ELSE 0 END) AS event_value,
       event_value::DECIMAL(38, 12) AS value_amount,
       coalesce(shot_xg, 0)::DECIMAL(38, 12) AS xg_amount,
       coalesce(obv_total_net, 0)::DECIMAL(38, 12) AS obv_amount,
       (event_type = 'shot' AND shot_outcome = 'goal' OR event_type = 'own goal against') IS TRUE AS goal,
       event_type = 'pass' AND pass_outcome IS NULL AS completed_pass,
       (minute // 5 * 5)::BIGINT AS interval_start
FROM clean_events
