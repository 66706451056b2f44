SELECT bar_id, symbol, bar_interval, bar_ts, avg_gain, avg_loss, rsi FROM {{raw_indicators}}
