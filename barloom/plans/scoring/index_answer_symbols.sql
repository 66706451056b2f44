SELECT index_id, bar_interval,
       row_number() OVER (PARTITION BY index_id, bar_interval ORDER BY weight DESC, symbol, line_no)::INT
           AS weight_rank,
       symbol, action, confidence, weight
FROM (SELECT * REPLACE (coalesce(weight, 0) AS weight) FROM {{load_index_weights}})
JOIN {{predict_per_symbol}} USING (symbol)
