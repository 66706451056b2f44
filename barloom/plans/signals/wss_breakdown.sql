SELECT index_id, line_no, symbol, action, confidence, weight, score, score * weight AS contrib,
       row_number() OVER (PARTITION BY index_id ORDER BY weight DESC, symbol, line_no)::INT AS weight_rank
FROM (SELECT * REPLACE (coalesce(weight, 0) AS weight) FROM {{load_index_weights}})
JOIN {{predict_per_symbol}} USING (symbol)
JOIN {{action_scores}} USING (action)
WHERE bar_interval = '1h'
