WITH merged AS MATERIALIZED (
    SELECT *, row_number() OVER () AS bar_id,
           min(bar_ts) FILTER (change_type <> 'kept') OVER (PARTITION BY symbol, bar_interval) AS since
    FROM {{upsert_bar_feed}}
)
SELECT * EXCLUDE (bar_id, atr)
FROM (WITH bars AS (FROM merged) FROM {{bar_features}})
WHERE bar_id IN (SELECT bar_id FROM merged WHERE bar_ts >= since)
