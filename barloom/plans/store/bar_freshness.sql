SELECT symbol, bar_interval,
       max(bar_ts) AS newest_ts,
       max(max(bar_ts)) OVER (PARTITION BY bar_interval) AS overall_ts,
       (epoch_us(overall_ts) - epoch_us(newest_ts)) // 1000000 AS lag_seconds,
       newest_ts + to_hours((bar_interval = '1h')::INT) AS timestamp_next
FROM bars
GROUP BY symbol, bar_interval
