SELECT feature, row_number() OVER (ORDER BY round(ks_stat, 12) DESC, feature)::INT AS drift_rank, ks_stat, drift_flag
FROM {{monitor_feature_drift}}
WHERE ks_stat IS NOT NULL
QUALIFY drift_rank <= 10
