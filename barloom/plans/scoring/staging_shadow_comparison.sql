WITH staged AS (SELECT * REPLACE ('Production' AS stage) FROM model_bundles WHERE stage = 'Staging'),
dataset AS {{bundle_dataset}},
named_inputs AS (
    SELECT bar_id AS item, input_name, input_value
    FROM dataset UNPIVOT (input_value FOR input_name IN (
        log_return, range_rel, body_rel, ma_s, ma_l, ma_cross, volatility, rsi, atr_rel, bb_width, volume))
    UNION ALL
    SELECT bar_id, 'sym_' || symbol, 1 FROM dataset
),
shadow AS (
    WITH model_bundles AS (FROM staged),
    inputs AS (FROM named_inputs JOIN {{production_inputs}} USING (input_name))
    FROM {{production_softmax}}
)
SELECT live.action AS production_action, shadow.action AS staging_action,
       count(*) AS n_bars, count(DISTINCT symbol) AS n_symbols, n_bars / sum(n_bars) OVER () AS share
FROM {{score_history}} AS live JOIN shadow ON bar_id = item
GROUP BY 1, 2
