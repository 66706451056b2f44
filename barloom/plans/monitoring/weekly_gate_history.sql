WITH dataset AS (FROM {{labelled_dataset}} WHERE bar_interval = '1h'),
sundays AS (SELECT DISTINCT bar_ts::DATE + (7 - dayofweek(bar_ts))::INT AS run FROM dataset),
tested AS (FROM dataset JOIN sundays ON bar_ts >= run - INTERVAL 60 DAY AND bar_ts < run)
SELECT run AS run_date, n_rows, drift_features, macro_f1, drift_features <= 10 AND macro_f1 >= 0.2 AS passed
FROM (SELECT run, count(*) AS n_rows FROM tested GROUP BY run)
JOIN (SELECT run, count(*) FILTER (drift_flag) AS drift_features FROM {{drift_tests}} GROUP BY run) USING (run)
JOIN (SELECT run, avg(f1) AS macro_f1 FROM {{class_tallies}} GROUP BY run) USING (run)
