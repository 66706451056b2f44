SELECT index_id, symbol, min(line_no) AS first_line_no, coalesce(sum(weight), 0) AS missing_weight
FROM {{load_index_weights}}
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM bars WHERE bar_interval = '1h')
GROUP BY index_id, symbol
