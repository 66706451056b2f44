WITH last_bars AS (
    SELECT *, lead(close_px) OVER backwards AS previous
    FROM {{complete_bars}}
    WINDOW backwards AS (PARTITION BY symbol, bar_interval ORDER BY bar_ts DESC, bar_id DESC)
    QUALIFY row_number() OVER backwards = 1
)
SELECT symbol, bar_interval, bar_ts, close_px AS price, volume,
       coalesce(close_px - previous, 0) AS price_change,
       CASE WHEN previous IS NULL THEN 0 ELSE price_change / nullif(previous, 0) * 100 END AS change_pct,
       CASE WHEN price_change >= 0 THEN 'positive' ELSE 'negative' END AS polarity
FROM last_bars
