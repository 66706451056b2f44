SELECT split, action, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       n_rows / sum(n_rows) OVER own AS share,
       sum(n_rows) OVER own / (n_rows * count(*) OVER own) AS class_weight
FROM {{pooled_training_set}}
GROUP BY split, action
WINDOW own AS (PARTITION BY split)
