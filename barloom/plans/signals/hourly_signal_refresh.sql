WITH index_weights AS {{refresh_index_weights}},
asked AS (
    SELECT DISTINCT index_id, source, upper(symbol) AS symbol,
           upper(symbol) IN (SELECT symbol FROM {{audit_provider_frames}} WHERE status = 'ok' AND bar_interval = '1h')
               AS is_saved
    FROM index_weights
    WHERE line_no <= 10
),
store AS (
    SELECT * FROM bars WHERE symbol NOT IN (SELECT symbol FROM asked WHERE is_saved)
    UNION ALL BY NAME
    SELECT * EXCLUDE (seq, frame_id), -row_number() OVER (ORDER BY frame_id, seq DESC) AS bar_id
    FROM {{ingest_symbol_bars}}
    WHERE symbol IN (SELECT symbol FROM asked WHERE is_saved)
),
runs AS (SELECT index_id, source, count(*) AS requested, count(*) FILTER (is_saved) AS saved FROM asked GROUP BY 1, 2)
SELECT runs.*, wss, n, signal
FROM runs
LEFT JOIN (WITH bars AS (FROM store) FROM {{index_signal}}) AS signals ON runs.index_id = signals.index_id AND saved > 0
