SELECT index_id, signal_ts, round(sum(score * coalesce(weight, 0)), 12) AS wss,
       CASE WHEN wss >= 0.5 THEN 'BUY /NQ' WHEN wss <= -0.5 THEN 'SELL /NQ' ELSE 'HOLD' END AS signal,
       count(DISTINCT symbol) AS num_symbols
FROM {{backtest_predictions}}
JOIN {{load_index_weights}} USING (index_id, symbol)
JOIN {{action_scores}} USING (action)
GROUP BY index_id, signal_ts
