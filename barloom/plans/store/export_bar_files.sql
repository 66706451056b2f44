WITH zoned AS (SELECT *, timezone('America/New_York', timezone('UTC', bar_ts)) AS local_ts FROM {{complete_bars}})
SELECT symbol, bar_interval,
       row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY bar_ts, bar_id) AS seq,
       replace(strftime(local_ts, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
           || printf('%+03d:00', date_diff('hour', bar_ts, local_ts)) AS stamp,
       bar_ts, open_px, high_px, low_px, close_px, volume
FROM zoned
