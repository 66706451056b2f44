-- The request's id stands in for the interval, which makes each request a series of its own.
WITH flat AS {{flatten_bar_requests}},
bars AS (
    SELECT [request_id, bar_no] AS bar_id, symbol, request_id AS bar_interval,
           coalesce(bar_ts, TIMESTAMP '20000-01-01') AS bar_ts, open_px, high_px, low_px, close_px, volume
    FROM flat
),
sizes AS (SELECT request_id, symbol, max(bar_no) FILTER (status <> 'invalid') AS n_bars FROM flat GROUP BY 1, 2)
SELECT request_id,
       CASE WHEN n_bars IS NULL THEN 'invalid' WHEN action IS NULL THEN 'too_short' ELSE 'ok' END AS status,
       sizes.symbol, n_bars, bar_id[2]::INT AS scored_bar_no,
       action, confidence, p_strong_sell, p_sell, p_hold, p_buy, p_strong_buy
FROM sizes LEFT JOIN {{predict_per_symbol}} ON request_id = bar_interval
