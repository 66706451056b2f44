WITH refreshed AS (SELECT symbol, bar_interval FROM {{audit_provider_frames}} WHERE status = 'ok')
SELECT symbol, bar_interval, seq, 'download' AS origin, bar_ts, open_px, high_px, low_px, close_px, volume
FROM {{ingest_symbol_bars}}
UNION ALL
SELECT symbol, bar_interval,
       row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY bar_ts NULLS LAST, bar_id),
       'stored', bar_ts, open_px, high_px, low_px, close_px, volume
FROM {{finite_bars}} ANTI JOIN refreshed USING (symbol, bar_interval)
