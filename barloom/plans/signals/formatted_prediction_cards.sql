WITH scored AS (
    SELECT symbol, bar_ts, timezone('America/New_York', timezone('UTC', bar_ts)) AS local_ts
    FROM {{predict_per_symbol}}
    WHERE bar_interval = '1h'
)
SELECT index_id, line_no, symbol,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(action, '_')], ' ') AS action_text,
       CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS polarity,
       round((confidence * 100)::DECIMAL(30, 9), 1) || '%' AS confidence_text,
       round((weight * 100)::DECIMAL(30, 9), 1) || '%' AS weight_text,
       round(contrib::DECIMAL(30, 9), 3)::VARCHAR AS contrib_text,
       strftime(local_ts, '%Y-%m-%dT%H:%M:%S')
           || printf('%+03d:00', date_diff('hour', bar_ts, local_ts)) AS scored_at_text
FROM {{wss_breakdown}} JOIN scored USING (symbol)
