SELECT bar_id, symbol, bar_interval, bar_ts, true_range, atr, atr_rel FROM {{raw_indicators}}
