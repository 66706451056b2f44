WITH bars AS (SELECT DISTINCT ON (delivery_id) delivery_id AS bar_id, * FROM bar_feed)
SELECT symbol, bar_interval, total_bars, coalesce(n_complete, 0) AS complete_bars,
       duplicate_timestamps, outside_market_hours, newest_ts
FROM {{stored_bar_quality}}
JOIN {{bar_freshness}} USING (symbol, bar_interval)
LEFT JOIN (SELECT symbol, bar_interval, count(*) AS n_complete FROM {{complete_bars}} GROUP BY 1, 2)
    USING (symbol, bar_interval)
