WITH tested AS (SELECT *, 0 AS run FROM {{labelled_dataset}} WHERE bar_interval = '1h'),
tallies AS {{class_tallies}}
SELECT label, "precision", recall, f1, support FROM tallies
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM tallies GROUP BY run
UNION ALL
SELECT 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support), weighted_avg(f1, support),
       sum(support)::BIGINT
FROM tallies GROUP BY run
UNION ALL
SELECT 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT FROM tallies GROUP BY run
