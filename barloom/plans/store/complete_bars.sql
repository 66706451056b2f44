SELECT bar_id, symbol, bar_interval, bar_ts, open_px, high_px, low_px, close_px, volume
FROM bars
WHERE bar_ts IS NOT NULL
  AND isfinite(open_px) AND isfinite(high_px) AND isfinite(low_px) AND isfinite(close_px) AND isfinite(volume)
