WITH classes AS (
    SELECT model_name, label, count(*) FILTER (is_correct) AS hits, count(*) FILTER (actual_action = label) AS support,
           2 * hits / (support + count(*) FILTER (predicted_action = label)) AS f1
    FROM (SELECT *, unnest(list_distinct([actual_action, predicted_action])) AS label FROM {{prediction_outcomes}})
    GROUP BY model_name, label
)
SELECT model_name, sum(support)::BIGINT AS n, count(*)::INT AS n_classes, sum(hits) / n AS accuracy,
       avg(f1) AS f1_macro, sum(f1 * support) / n AS f1_weighted,
       row_number() OVER (
           ORDER BY round(f1_macro, 12) DESC, round(accuracy, 12) DESC,
                    list_position(['logreg', 'rf', 'et', 'gb', 'hgbt', 'mlp', 'svc'], model_name) NULLS LAST, model_name
       )::INT AS model_rank,
       model_rank = 1 AS is_champion
FROM classes
GROUP BY model_name
