-- The production model's measures per run and action, on the newer side of a table named tested.
WITH outcomes AS (
    SELECT run, scored.action AS predicted,
           CASE WHEN r_next <= -label_params.threshold_t2 THEN 'strong_sell'
                WHEN r_next <= -label_params.threshold_t1 THEN 'sell'
                WHEN r_next <= label_params.threshold_t1 THEN 'hold'
                WHEN r_next <= label_params.threshold_t2 THEN 'buy' ELSE 'strong_buy' END AS actual
    FROM {{drift_sides}}
    JOIN {{score_history}} AS scored USING (bar_id)
    JOIN model_bundles ON stage = 'Production'
    WHERE NOT is_older
)
SELECT run, label, count(*) FILTER (actual = predicted) AS hits, count(*) FILTER (actual = label) AS support,
       coalesce(hits / nullif(count(*) FILTER (predicted = label), 0), 0) AS "precision",
       coalesce(hits / nullif(support, 0), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS label FROM outcomes)
GROUP BY run, label
