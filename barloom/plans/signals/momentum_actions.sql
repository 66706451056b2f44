SELECT index_id, symbol, change_pct, action, score, weight, score * weight AS weighted_score
FROM {{quoted_constituents}} JOIN {{action_scores}} USING (action)
