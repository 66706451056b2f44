WITH lines AS (
    SELECT index_id, line_no, upper(symbol) AS symbol, CASE WHEN isfinite(weight) THEN weight END AS weight
    FROM index_weights
)
SELECT index_id, line_no, symbol,
       CASE WHEN sum(weight) OVER own > 0 THEN weight / sum(weight) OVER own ELSE weight END AS weight,
       symbol IS NOT NULL AND line_no = min(line_no) OVER (PARTITION BY index_id, symbol) AS is_first
FROM lines
WINDOW own AS (PARTITION BY index_id)
