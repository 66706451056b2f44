WITH attempts AS (
    SELECT symbol, bool_or(status = 'ok') AS is_saved,
           last(if(status = 'empty', status, status || ': ' || missing_columns) ORDER BY fetched_at, frame_id)
               AS complaint
    FROM {{audit_provider_frames}} JOIN (SELECT frame_id, fetched_at FROM provider_frames) USING (frame_id)
    WHERE bar_interval = '1h'
    GROUP BY symbol
)
SELECT index_id, symbol, first_line_no, coalesce(complaint, 'no_download') AS reason
FROM {{index_constituents}} LEFT JOIN attempts USING (symbol)
WHERE is_saved IS NOT TRUE
