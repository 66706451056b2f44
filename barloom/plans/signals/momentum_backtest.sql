WITH calls AS (
    SELECT symbol, bar_ts, (c - p) / nullif(p, 0) * 100 AS change_pct,
           CASE WHEN change_pct > 2 THEN 2 WHEN change_pct > 0.5 THEN 1
                WHEN change_pct < -2 THEN -2 WHEN change_pct < -0.5 THEN -1 ELSE 0 END AS score
    FROM {{clean_indicators}}
    WHERE bar_interval = '1h' AND seq > 20 AND next_ts IS DISTINCT FROM bar_ts
)
SELECT index_id, signal_ts, round(sum(score * coalesce(weight, 0)), 12) AS wss,
       CASE WHEN wss >= 0.5 THEN 'BUY /NQ' WHEN wss <= -0.5 THEN 'SELL /NQ' ELSE 'HOLD' END AS signal,
       count(DISTINCT calls.symbol) AS num_symbols
FROM {{timeline_lines}} AS lines ASOF JOIN calls ON lines.symbol = calls.symbol AND signal_ts >= bar_ts
GROUP BY index_id, signal_ts
