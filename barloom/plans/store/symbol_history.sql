SELECT bar_id, symbol, bar_interval, bar_ts, local_ts,
       row_number() OVER (ORDER BY bar_ts NULLS LAST, bar_id) AS seq,
       open_px, high_px, low_px, close_px, volume
FROM {{finite_bars}}
WHERE symbol = upper('zuvqo') AND bar_interval = '1h'
