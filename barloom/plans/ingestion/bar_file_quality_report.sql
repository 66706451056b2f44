WITH bars AS (SELECT *, row_no AS bar_id FROM {{file_lines}} WHERE bar_interval = '1h'),
verdicts AS (
    SELECT symbol,
           CASE WHEN lines IS NULL THEN 'missing_file'
                WHEN len(lines) = 0 THEN 'error'
                WHEN NOT has_columns THEN 'missing_columns'
                WHEN symbol IN (SELECT symbol FROM bars WHERE stamp <> '' AND bar_ts IS NULL) THEN 'error'
                ELSE 'ok' END AS status
    FROM (SELECT DISTINCT upper(symbol) AS symbol FROM index_weights WHERE symbol IS NOT NULL)
    LEFT JOIN (SELECT * FROM {{file_headers}} WHERE bar_interval = '1h') USING (symbol)
)
SELECT symbol, status,
       CASE status WHEN 'ok' THEN coalesce(total_bars, 0) END AS total_bars,
       CASE status WHEN 'ok' THEN coalesce(coverage_pct, 0) END AS coverage_pct,
       CASE status WHEN 'ok' THEN coalesce(missing_bars, 195) END AS missing_bars,
       CASE status WHEN 'ok' THEN coalesce(duplicate_timestamps, 0) END AS duplicate_timestamps,
       CASE status WHEN 'ok' THEN coalesce(outside_market_hours, 0) END AS outside_market_hours
FROM verdicts LEFT JOIN {{stored_bar_quality}} USING (symbol)
