WITH merged AS MATERIALIZED (
    SELECT *, row_number() OVER () AS bar_id FROM {{upsert_bar_feed}} WHERE bar_interval = '1h'
),
ages AS (
    SELECT index_id, max(bar_ts) AS data_as_of
    FROM index_weights JOIN merged ON upper(index_weights.symbol) = merged.symbol
    GROUP BY index_id
)
SELECT index_id, wss, signal, n, data_as_of
FROM (WITH bars AS (FROM merged) FROM {{index_signal}}) LEFT JOIN ages USING (index_id)
