SELECT bar_id, symbol, bar_interval, bar_ts,
       log_return, range_rel, body_rel, ma_s, ma_l, ma_cross, volatility, rsi, atr, atr_rel, bb_width, volume
FROM {{clean_indicators}}
