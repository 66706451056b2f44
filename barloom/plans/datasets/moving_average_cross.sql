SELECT bar_id, symbol, bar_interval, bar_ts, ma_s, ma_l, ma_cross FROM {{raw_indicators}}
