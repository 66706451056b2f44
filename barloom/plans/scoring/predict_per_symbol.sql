SELECT symbol, bar_interval, * EXCLUDE (symbol, bar_interval)
FROM {{score_history}}
QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY bar_ts DESC, bar_id DESC) = 1
