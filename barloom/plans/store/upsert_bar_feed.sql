WITH target AS (
    SELECT * FROM {{complete_bars}}
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, bar_ts ORDER BY bar_id DESC) = 1
)
SELECT symbol, bar_interval, bar_ts,
       coalesce(fed.open_px, target.open_px) AS open_px,
       coalesce(fed.high_px, target.high_px) AS high_px,
       coalesce(fed.low_px, target.low_px) AS low_px,
       coalesce(fed.close_px, target.close_px) AS close_px,
       coalesce(fed.volume, target.volume) AS volume,
       CASE WHEN bar_id IS NULL THEN 'inserted' WHEN delivery_id IS NULL THEN 'kept' ELSE 'updated' END AS change_type
FROM target FULL JOIN {{stream_clean_bars}} AS fed USING (symbol, bar_interval, bar_ts)
