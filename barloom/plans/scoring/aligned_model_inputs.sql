SELECT * FROM {{scorable_inputs}}
WHERE bar_id IN (
    SELECT last(bar_id ORDER BY bar_ts, bar_id) FROM {{labelled_dataset}} WHERE bar_interval = '1h' GROUP BY symbol
)
