WITH parsed AS (
    SELECT * FROM {{parse_holdings_pages}}
    WHERE page_id IN (SELECT last(page_id ORDER BY fetched_at, page_id) FROM holdings_pages GROUP BY index_id)
),
lines AS (
    SELECT index_id, line_no, symbol, weight, 'page' AS source, page_id FROM parsed WHERE status = 'ok'
    UNION ALL
    SELECT index_id, fixed.line_no, fixed.symbol, fixed.weight, 'fallback', page_id
    FROM parsed JOIN fallback_weights AS fixed ON status NOT IN ('ok', 'no_rows')
)
SELECT index_id, line_no, symbol,
       CASE WHEN sum(weight) OVER own > 0 THEN weight / sum(weight) OVER own ELSE weight END AS weight,
       source, page_id
FROM lines
WINDOW own AS (PARTITION BY index_id)
