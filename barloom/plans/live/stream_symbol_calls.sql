WITH merged AS MATERIALIZED (
    SELECT *, row_number() OVER () AS bar_id FROM {{upsert_bar_feed}} WHERE bar_interval = '1h'
)
SELECT symbol, bar_ts, action, confidence, newest_ts
FROM (WITH bars AS (FROM merged) FROM {{predict_per_symbol}})
JOIN (SELECT symbol, max(bar_ts) AS newest_ts FROM merged GROUP BY symbol) USING (symbol)
