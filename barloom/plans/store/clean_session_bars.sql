SELECT bar_id, symbol, bar_interval, bar_ts, local_ts,
       row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY bar_ts, bar_id) AS seq,
       open_px, high_px, low_px, close_px, volume
FROM {{session_bars}}
