SELECT file_name[:-8] AS symbol, file_name[-6:-5] AS bar_interval,
       [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> ''] AS lines,
       string_split(lines[1], ',') AS names,
       list_has_all(names, ['timestamp', 'open', 'high', 'low', 'close', 'volume']) AS has_columns
FROM bar_files
WHERE length(file_name) > 7 AND file_name[-7:] IN ('_1h.csv', '_5m.csv')
