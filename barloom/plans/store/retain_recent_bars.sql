WITH usable AS {{complete_bars}}
SELECT bar_id, symbol, bar_interval, bar_ts,
       row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY bar_ts DESC, bar_id DESC)::INT AS age_rank,
       open_px, high_px, low_px, close_px, volume
FROM usable
WHERE bar_ts >= (SELECT max(bar_ts) FROM usable) - INTERVAL 60 DAY
QUALIFY age_rank <= CASE bar_interval WHEN '5m' THEN 820 ELSE 220 END
