WITH calls AS (
    SELECT * FROM {{scored_bars}}
    WHERE bar_interval = '1h' AND r_next IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, next_ts ORDER BY bar_ts DESC, bar_id DESC) = 1
)
SELECT index_id, signal_ts, calls.symbol, bar_id, bar_ts, action, confidence
FROM {{timeline_lines}} AS lines ASOF JOIN calls ON lines.symbol = calls.symbol AND signal_ts >= next_ts
WHERE is_first
