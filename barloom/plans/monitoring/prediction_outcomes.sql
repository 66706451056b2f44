WITH calls AS (
    SELECT * FROM prediction_log
    WHERE predicted_action IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, symbol, bar_ts ORDER BY logged_at DESC, prediction_id DESC) = 1
),
truth AS (
    SELECT * FROM {{forward_labels}}
    WHERE bar_interval = '1h'
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY bar_id DESC) = 1
)
SELECT prediction_id, model_name, symbol, bar_ts, predicted_action,
       CASE WHEN isfinite(confidence) THEN confidence END AS confidence,
       r_next, action AS actual_action, predicted_action = action AS is_correct
FROM calls JOIN truth USING (symbol, bar_ts)
WHERE r_next IS NOT NULL
