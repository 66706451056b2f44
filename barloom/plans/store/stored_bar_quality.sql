SELECT symbol, bar_interval,
       count(*) AS total_bars,
       round(100 * count(open_px + high_px + low_px + close_px + volume) FILTER (bar_ts IS NOT NULL) / count(*), 2)
           AS coverage_pct,
       greatest(0, 195 - count(*)) AS missing_bars,
       count(*) - count(DISTINCT [bar_ts]) AS duplicate_timestamps,
       count(*) FILTER (hour(local_ts) NOT BETWEEN 9 AND 16) AS outside_market_hours
FROM {{finite_bars}}
GROUP BY symbol, bar_interval
