SELECT bar_id, symbol, bar_interval, bar_ts, r_next, action, score
FROM {{clean_indicators}} LEFT JOIN {{action_scores}} USING (action)
