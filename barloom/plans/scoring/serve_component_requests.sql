WITH stored AS (SELECT symbol, bar_interval, timestamp_next AS due, true AS is_stored FROM {{bar_freshness}}),
filled AS (SELECT DISTINCT symbol, bar_interval, true AS is_filled FROM {{complete_bars}})
SELECT request_id, symbol, bar_interval,
       CASE WHEN symbol IS NULL THEN 'invalid' WHEN is_stored IS NULL THEN 'not_found'
            WHEN is_filled IS NULL THEN 'empty' WHEN action IS NULL THEN 'too_short' ELSE 'ok' END AS status,
       action, confidence, p_strong_sell, p_sell, p_hold, p_buy, p_strong_buy,
       CASE status WHEN 'ok' THEN due END AS timestamp_next
FROM {{component_requests}}
LEFT JOIN stored USING (symbol, bar_interval)
LEFT JOIN filled USING (symbol, bar_interval)
LEFT JOIN {{predict_per_symbol}} USING (symbol, bar_interval)
