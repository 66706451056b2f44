SELECT index_id, symbol, min(line_no) AS first_line_no,
       coalesce(sum(weight) FILTER (is_first), 0) AS weight, coalesce(sum(weight), 0) AS total_weight
FROM {{load_index_weights}}
WHERE symbol IS NOT NULL
GROUP BY index_id, symbol
