WITH leading_lines AS (
    SELECT index_id, upper(symbol) AS symbol FROM index_weights
    QUALIFY row_number() OVER (PARTITION BY index_id ORDER BY line_no) <= 10
)
SELECT * EXCLUDE (local_ts)
FROM {{finite_bars}}
JOIN (SELECT symbol, count(DISTINCT index_id) AS n_indices FROM leading_lines GROUP BY symbol) USING (symbol)
WHERE bar_interval = '1h'
