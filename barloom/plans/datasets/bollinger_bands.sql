SELECT bar_id, symbol, bar_interval, bar_ts, ma_l AS band_mid, volatility,
       ma_l + 2 * volatility AS band_upper, ma_l - 2 * volatility AS band_lower, bb_width
FROM {{raw_indicators}}
