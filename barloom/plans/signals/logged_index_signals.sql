WITH last_calls AS (
    SELECT model_name, symbol, predicted_action AS action FROM prediction_log
    QUALIFY row_number() OVER (
        PARTITION BY model_name, symbol ORDER BY bar_ts DESC, logged_at DESC, prediction_id DESC) = 1
)
SELECT model_name, index_id, count(*) AS n, count(*) - count(score) AS n_unknown,
       round(coalesce(sum(score * weight), 0), 12) AS wss,
       CASE WHEN wss >= 0.5 THEN 'BUY /NQ' WHEN wss <= -0.5 THEN 'SELL /NQ' ELSE 'HOLD' END AS signal
FROM last_calls JOIN {{load_index_weights}} USING (symbol) LEFT JOIN {{action_scores}} USING (action)
GROUP BY model_name, index_id
