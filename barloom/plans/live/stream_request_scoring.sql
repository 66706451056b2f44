SELECT date_trunc('hour', received_at) AS hour_start, CASE status WHEN 'ok' THEN action ELSE status END AS outcome,
       count(*) AS n_requests, avg(confidence) AS mean_confidence
FROM {{serve_bar_requests}} JOIN (SELECT DISTINCT request_id, received_at FROM bar_requests) USING (request_id)
GROUP BY hour_start, outcome
