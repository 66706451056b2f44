SELECT * EXCLUDE (next_ts, r_next) FROM {{scored_bars}} WHERE r_next IS NOT NULL
