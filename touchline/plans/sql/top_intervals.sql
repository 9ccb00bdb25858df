SELECT match_id,
       row_number() OVER (PARTITION BY match_id ORDER BY events_in_interval DESC, team, minute_interval_start)::INT
           AS rank,
       team, minute_interval_start AS interval_start, minute_interval_end AS interval_end,
       events_in_interval AS events, passes_in_interval AS passes, shots_in_interval AS shots,
       recoveries_in_interval AS recoveries, pressures_in_interval AS pressures, xg_in_interval AS xg
FROM backfill_intensity
QUALIFY rank <= 10
