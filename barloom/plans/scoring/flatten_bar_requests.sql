WITH bodies AS (
    SELECT request_id, try_cast(any_value(body_json) AS JSON) AS body FROM bar_requests GROUP BY request_id
),
well_formed AS (
    SELECT request_id, upper(body ->> 'symbol') AS symbol, coalesce(body ->> 'interval', '1h') AS bar_interval,
           json_extract(body, '$.bars[*]') AS elements
    FROM bodies
    WHERE json_type(body, '$.symbol') = 'VARCHAR' AND json_type(body, '$.bars') = 'ARRAY'
      AND coalesce(json_type(body, '$.interval'), 'VARCHAR') = 'VARCHAR'
),
stamped AS (
    SELECT request_id, bar_no, bar ->> 'timestamp' AS stamp,
           [try_cast(number AS DOUBLE)
            FOR number IN json_extract_string(bar, ['$.open', '$.high', '$.low', '$.close', '$.volume'])] AS numbers,
           len([number FOR number IN numbers IF isfinite(number)]) = 5
               AND coalesce(json_type(bar, '$.timestamp'), 'NULL') IN ('VARCHAR', 'NULL') AS is_sound
    FROM (SELECT request_id, generate_subscripts(elements, 1)::INT AS bar_no, unnest(elements) AS bar FROM well_formed)
),
accepted AS (
    SELECT * FROM well_formed LEFT JOIN {{parsed_stamps}} USING (request_id)
    WHERE request_id NOT IN (SELECT request_id FROM stamped WHERE is_sound IS NOT TRUE)
)
SELECT request_id, coalesce(accepted.bar_no, 0) AS bar_no,
       CASE WHEN symbol IS NULL THEN 'invalid' WHEN accepted.bar_no IS NULL THEN 'empty' ELSE 'ok' END AS status,
       symbol, bar_interval, bar_ts,
       numbers[1] AS open_px, numbers[2] AS high_px, numbers[3] AS low_px, numbers[4] AS close_px, numbers[5] AS volume
FROM bodies LEFT JOIN accepted USING (request_id)
