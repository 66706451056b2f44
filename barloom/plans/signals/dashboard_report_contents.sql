-- The dashboard's summary without the time at which its report was written.
SELECT index_id, wss, signal, n,
       CASE WHEN signal LIKE '%BUY%' THEN 'BULLISH' WHEN signal LIKE '%SELL%' THEN 'BEARISH'
            ELSE 'NEUTRAL' END AS stance,
       CASE stance WHEN 'NEUTRAL' THEN 'Low' ELSE 'High' END AS confidence_level,
       count(*) FILTER (score > 0) AS n_positive,
       count(*) FILTER (score < 0) AS n_negative,
       count(*) FILTER (score = 0) AS n_neutral,
       min(symbol) FILTER (weight_rank = 1) AS top_symbol,
       (SELECT max(bar_ts) FROM {{complete_bars}} WHERE bar_interval = '1h') AS data_as_of
FROM {{index_signal}} LEFT JOIN {{wss_breakdown}} USING (index_id)
GROUP BY index_id, wss, signal, n
