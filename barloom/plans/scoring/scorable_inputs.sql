-- One row per scorable bar and input of the production model.
SELECT symbol, input_no, bar_id, input_name,
       CASE input_name
           WHEN 'log_return' THEN log_return WHEN 'range_rel' THEN range_rel WHEN 'body_rel' THEN body_rel
           WHEN 'ma_s' THEN ma_s WHEN 'ma_l' THEN ma_l WHEN 'ma_cross' THEN ma_cross
           WHEN 'volatility' THEN volatility WHEN 'rsi' THEN rsi WHEN 'atr_rel' THEN atr_rel
           WHEN 'bb_width' THEN bb_width WHEN 'volume' THEN volume
           ELSE (input_name = 'sym_' || symbol)::DOUBLE END AS input_value
FROM {{clean_indicators}} JOIN {{production_inputs}} ON scorable
