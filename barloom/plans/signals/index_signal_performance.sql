WITH periods AS (
    SELECT index_id, signal, signal_ts, lead(signal_ts) OVER (PARTITION BY index_id ORDER BY signal_ts) AS end_ts
    FROM {{index_backtest}}
),
prices AS (
    SELECT symbol, bar_ts, last(close_px ORDER BY bar_id) AS price
    FROM {{complete_bars}}
    WHERE bar_interval = '1h'
    GROUP BY symbol, bar_ts
),
held AS (FROM periods JOIN {{load_index_weights}} USING (index_id) WHERE end_ts IS NOT NULL),
returns AS (
    SELECT index_id, signal,
           round(coalesce(sum(weight * (ending.price - opening.price) / opening.price)
                          FILTER (opening.price > 0 AND ending.price > 0), 0), 12) AS period_return
    FROM held
    ASOF LEFT JOIN prices AS opening ON held.symbol = opening.symbol AND signal_ts >= opening.bar_ts
    ASOF LEFT JOIN prices AS ending ON held.symbol = ending.symbol AND end_ts >= ending.bar_ts
    GROUP BY index_id, signal, signal_ts
)
SELECT index_id, signal, count(*) AS n_periods,
       count(*) FILTER (period_return > 0) AS n_up, count(*) FILTER (period_return < 0) AS n_down,
       avg(period_return) AS mean_return,
       CASE signal WHEN 'BUY /NQ' THEN n_up WHEN 'SELL /NQ' THEN n_down END / n_periods AS hit_rate
FROM returns
GROUP BY index_id, signal
