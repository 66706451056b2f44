SELECT DISTINCT request_id, received_at, upper(symbol) AS symbol, coalesce(bar_interval, '1h') AS bar_interval
FROM lookup_requests
WHERE route = 'component'
