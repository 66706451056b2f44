SELECT frame_id, symbol, bar_interval,
       coalesce(len(frame_rows), 0)::INT AS n_rows,
       header_level, close_source,
       concat_ws(',',
                 CASE WHEN NOT list_contains(names, 'open') THEN 'open' END,
                 CASE WHEN NOT list_contains(names, 'high') THEN 'high' END,
                 CASE WHEN NOT list_contains(names, 'low') THEN 'low' END,
                 CASE WHEN close_source IS NULL THEN 'close' END,
                 CASE WHEN NOT list_contains(names, 'volume') THEN 'volume' END) AS missing_columns,
       CASE WHEN n_rows = 0 THEN 'empty' WHEN missing_columns <> '' THEN 'missing_columns' ELSE 'ok' END AS status
FROM {{frame_headers}}
