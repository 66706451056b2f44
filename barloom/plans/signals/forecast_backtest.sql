WITH calls AS (
    SELECT symbol, bar_ts, score
    FROM {{scored_bars}} JOIN {{action_scores}} USING (action)
    WHERE bar_interval = '1h'
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY bar_id DESC) = 1
)
SELECT index_id, signal_ts, round(sum(score * coalesce(weight, 0)), 12) AS wss,
       CASE WHEN wss >= 0.5 THEN 'BUY /NQ' WHEN wss <= -0.5 THEN 'SELL /NQ' ELSE 'HOLD' END AS signal,
       count(DISTINCT calls.symbol) AS num_symbols
FROM {{timeline_lines}} AS lines ASOF JOIN calls ON lines.symbol = calls.symbol AND signal_ts >= bar_ts
GROUP BY index_id, signal_ts
