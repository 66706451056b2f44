WITH asked AS (FROM {{component_requests}} WHERE symbol IS NOT NULL),
known AS (
    SELECT request_id, count(*) AS n_history
    FROM asked JOIN {{complete_bars}} USING (symbol, bar_interval)
    WHERE bar_ts <= received_at
    GROUP BY request_id
),
calls AS (
    SELECT request_id, bar_id, action, confidence
    FROM asked JOIN {{scored_bars}} USING (symbol, bar_interval)
    WHERE r_next IS NOT NULL AND next_ts <= received_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY bar_ts DESC, bar_id DESC) = 1
)
SELECT request_id, symbol, bar_interval, coalesce(n_history, 0) AS n_history, bar_id, action, confidence
FROM asked LEFT JOIN known USING (request_id) LEFT JOIN calls USING (request_id)
