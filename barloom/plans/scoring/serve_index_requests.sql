WITH asked AS (
    SELECT DISTINCT request_id, index_id, coalesce(bar_interval, '1h') AS bar_interval
    FROM lookup_requests
    WHERE route = 'index'
),
answers AS (
    SELECT index_id, bar_interval, round(sum(score * coalesce(weight, 0)), 12) AS wss,
           CASE WHEN wss >= 0.5 THEN 'BUY /NQ' WHEN wss <= -0.5 THEN 'SELL /NQ' ELSE 'HOLD' END AS signal,
           count(*) AS n, first(timestamp_next ORDER BY line_no) AS timestamp_next
    FROM {{load_index_weights}}
    JOIN {{predict_per_symbol}} USING (symbol)
    JOIN {{action_scores}} USING (action)
    JOIN {{bar_freshness}} USING (symbol, bar_interval)
    GROUP BY index_id, bar_interval
)
SELECT request_id, index_id, bar_interval,
       CASE WHEN n > 0 THEN 'ok' WHEN index_id IN (SELECT index_id FROM index_weights) THEN 'no_predictions'
            ELSE 'unsupported' END AS status,
       wss, signal, n, timestamp_next
FROM asked LEFT JOIN answers USING (index_id, bar_interval)
