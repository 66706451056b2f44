WITH inputs AS (SELECT bar_id AS item, input_no, input_value FROM {{scorable_inputs}})
SELECT bar_id, symbol, bar_interval, bar_ts, next_ts, r_next, verdict.* EXCLUDE (item)
FROM {{clean_indicators}} JOIN {{production_softmax}} AS verdict ON bar_id = item
