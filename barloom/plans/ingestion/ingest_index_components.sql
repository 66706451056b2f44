WITH members AS (
    SELECT index_id, upper(symbol) AS symbol, min(line_no) AS first_line_no FROM index_weights GROUP BY 1, 2
),
usable AS (
    SELECT DISTINCT symbol, true AS is_saved FROM {{audit_provider_frames}} WHERE status = 'ok' AND bar_interval = '1h'
),
sizes AS (SELECT symbol, count(*) AS n_bars FROM {{downloaded_bars}} WHERE bar_interval = '1h' GROUP BY symbol)
SELECT index_id, count(symbol) AS total, count(is_saved) AS saved,
       coalesce(string_agg(symbol, ',' ORDER BY first_line_no) FILTER (is_saved IS NULL), '') AS failed_symbols,
       coalesce(sum(n_bars), 0)::BIGINT AS bars_saved,
       CASE saved WHEN 0 THEN 'failed' ELSE 'ok' END AS status
FROM members LEFT JOIN usable USING (symbol) LEFT JOIN sizes USING (symbol)
GROUP BY index_id
