-- Every stored bar, with NaN and infinite numbers as null and with the exchange's wall clock.
SELECT bar_id, symbol, bar_interval, bar_ts,
       timezone('America/New_York', timezone('UTC', bar_ts)) AS local_ts,
       CASE WHEN isfinite(open_px) THEN open_px END AS open_px,
       CASE WHEN isfinite(high_px) THEN high_px END AS high_px,
       CASE WHEN isfinite(low_px) THEN low_px END AS low_px,
       CASE WHEN isfinite(close_px) THEN close_px END AS close_px,
       CASE WHEN isfinite(volume) THEN volume END AS volume
FROM bars
