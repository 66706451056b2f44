WITH kinds AS (
    SELECT index_id, threshold_pct,
           CASE WHEN wss >= threshold_pct / 100 THEN 'buy' WHEN wss <= -threshold_pct / 100 THEN 'sell'
                ELSE 'hold' END AS kind,
           lag(kind) OVER (PARTITION BY index_id, threshold_pct ORDER BY signal_ts) AS previous
    FROM (SELECT *, unnest([25, 50, 75, 100]) AS threshold_pct FROM {{index_backtest}})
)
SELECT index_id, threshold_pct,
       count(*) FILTER (kind = 'buy') AS n_buy,
       count(*) FILTER (kind = 'sell') AS n_sell,
       count(*) FILTER (kind = 'hold') AS n_hold,
       count(*) FILTER (kind <> previous) AS n_switches
FROM kinds
GROUP BY index_id, threshold_pct
