WITH stamped AS (
    SELECT frame_id, symbol, bar_interval, names, close_source,
           generate_subscripts(frame_rows, 1)::INT AS row_no, unnest(frame_rows, max_depth := 2)
    FROM {{frame_headers}}
),
bars AS (
    SELECT {'frame_id': frame_id, 'row_no': row_no} AS bar_id, symbol, bar_interval, bar_ts,
           cells[list_position(names, 'open')] AS open_px,
           cells[list_position(names, 'high')] AS high_px,
           cells[list_position(names, 'low')] AS low_px,
           cells[list_position(names, close_source)] AS close_px,
           cells[list_position(names, 'volume')] AS volume
    FROM {{parsed_stamps}}
    WHERE close_source IS NOT NULL
)
SELECT bar_id.frame_id, bar_id.row_no, symbol, bar_interval, bar_ts, local_ts,
       open_px, high_px, low_px, close_px, volume
FROM {{session_bars}}
