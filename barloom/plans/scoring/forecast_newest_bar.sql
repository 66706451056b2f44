SELECT symbol, bar_interval, * EXCLUDE (symbol, bar_interval, next_ts, r_next),
       bar_ts + to_hours((bar_interval = '1h')::INT) AS timestamp_next
FROM {{scored_bars}}
QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY bar_ts DESC, bar_id DESC) = 1
