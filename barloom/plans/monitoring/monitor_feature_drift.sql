WITH tested AS (SELECT *, 0 AS run FROM {{labelled_dataset}} WHERE bar_interval = '1h')
SELECT feature, coalesce(n_ref, 0) AS n_ref, coalesce(n_cur, 0) AS n_cur, ks_stat, p_value,
       coalesce(drift_flag, false) AS drift_flag
FROM unnest(['log_return', 'range_rel', 'body_rel', 'ma_s', 'ma_l', 'ma_cross',
             'volatility', 'rsi', 'atr_rel', 'bb_width', 'volume']) AS features(feature)
LEFT JOIN {{drift_tests}} USING (feature)
