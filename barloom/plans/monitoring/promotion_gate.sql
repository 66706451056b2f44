SELECT *, 10 AS drift_threshold, 0.2::DOUBLE AS f1_threshold, drift_features <= 10 AND macro_f1 >= 0.2 AS passed
FROM (
    SELECT (SELECT count(*) FROM {{monitor_feature_drift}} WHERE drift_flag) AS drift_features,
           coalesce((SELECT f1 FROM {{monitor_class_quality}} WHERE label = 'macro avg'), 0) AS macro_f1
)
