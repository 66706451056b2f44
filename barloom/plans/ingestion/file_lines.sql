WITH data_lines AS (
    SELECT symbol, bar_interval, names,
           generate_subscripts(lines[2:], 1) AS row_no, string_split(unnest(lines[2:]), ',') AS fields
    FROM {{file_headers}}
    WHERE has_columns
),
stamped AS (
    SELECT symbol, bar_interval, row_no, fields[list_position(names, 'timestamp')] AS stamp,
           [CASE WHEN regexp_full_match(field, '[-+.0-9eE]+') AND isfinite(try_cast(field AS DOUBLE))
                 THEN try_cast(field AS DOUBLE) END
            FOR field IN [fields[list_position(names, name)] FOR name IN ['open', 'high', 'low', 'close', 'volume']]
           ] AS numbers
    FROM data_lines
)
SELECT symbol, bar_interval, row_no, stamp, bar_ts,
       timezone('America/New_York', timezone('UTC', bar_ts)) AS local_ts,
       numbers[1] AS open_px, numbers[2] AS high_px, numbers[3] AS low_px, numbers[4] AS close_px, numbers[5] AS volume
FROM {{parsed_stamps}}
