WITH tested AS (SELECT *, symbol AS run FROM {{labelled_dataset}} WHERE bar_interval = '1h')
SELECT run AS symbol, * EXCLUDE (run) FROM {{drift_tests}}
