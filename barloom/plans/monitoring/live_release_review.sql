WITH models AS (
    SELECT DISTINCT model_version, feature_columns, classes, intercepts, coefficients, feature_params, label_params
    FROM (FROM model_releases UNION ALL BY NAME FROM model_bundles WHERE stage = 'Production')
),
periods AS (
    SELECT release_id, model_version, released_at, lead(released_at) OVER in_order AS replaced_at,
           coalesce(lag(model_version) OVER in_order,
                    (SELECT model_version FROM model_bundles WHERE stage = 'Production')) AS previous_version
    FROM model_releases
    WINDOW in_order AS (ORDER BY released_at, release_id)
),
merged AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY symbol, bar_interval, bar_ts) AS bar_id, * FROM {{upsert_bar_feed}}
),
dataset AS MATERIALIZED (
    WITH bars AS (FROM merged), model_bundles AS (SELECT *, 'Staging' AS stage FROM models)
    FROM {{bundle_dataset}}
    WHERE bar_ts >= (SELECT min(released_at) FROM model_releases)
),
inputs AS (
    SELECT model_version, bar_id, input_name, input_value
    FROM dataset UNPIVOT (input_value FOR input_name IN (
        log_return, range_rel, body_rel, ma_s, ma_l, ma_cross, volatility, rsi, atr_rel, bb_width, volume))
    UNION ALL
    SELECT model_version, bar_id, 'sym_' || symbol, 1 FROM dataset
),
terms AS (
    SELECT model_version, class, intercept, unnest(feature_columns) AS input_name, unnest(weights) AS weight
    FROM (
        SELECT *, unnest(classes) AS class, unnest(intercepts) AS intercept, unnest(coefficients) AS weights FROM models
    )
),
logits AS (
    SELECT model_version, bar_id, class, intercept + sum(weight * input_value) AS logit
    FROM inputs JOIN terms USING (model_version, input_name)
    GROUP BY model_version, bar_id, class, intercept
),
calls AS MATERIALIZED (
    SELECT model_version, bar_id, bar_ts, action AS actual, first(class ORDER BY logit DESC, class) AS predicted
    FROM logits JOIN dataset USING (model_version, bar_id)
    GROUP BY ALL
),
compared AS (
    SELECT release_id, live.actual, live.predicted, old.actual AS old_actual, old.predicted AS old_predicted
    FROM periods
    JOIN calls AS live USING (model_version)
    JOIN calls AS old ON old.model_version = previous_version AND old.bar_id = live.bar_id
    WHERE live.bar_ts >= released_at AND (replaced_at IS NULL OR live.bar_ts < replaced_at)
),
outcomes AS (
    SELECT release_id, true AS is_live, actual, predicted FROM compared
    UNION ALL
    SELECT release_id, false, old_actual, old_predicted FROM compared
),
classes AS (
    SELECT release_id, is_live,
           2 * count(*) FILTER (actual = predicted)
               / (count(*) FILTER (actual = label) + count(*) FILTER (predicted = label)) AS f1
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS label FROM outcomes)
    GROUP BY release_id, is_live, label
)
SELECT release_id, model_version, previous_version, coalesce(n_bars, 0) AS n_bars, coalesce(n_changed, 0) AS n_changed,
       macro_f1, previous_f1, coalesce(macro_f1 < 0.20, false) AS alert
FROM periods
LEFT JOIN (
    SELECT release_id, count(*) AS n_bars, count(*) FILTER (predicted != old_predicted) AS n_changed
    FROM compared GROUP BY release_id
) USING (release_id)
LEFT JOIN (
    SELECT release_id, avg(f1) FILTER (is_live) AS macro_f1, avg(f1) FILTER (NOT is_live) AS previous_f1
    FROM classes GROUP BY release_id
) USING (release_id)
