SELECT bar_id, symbol, bar_ts,
       row_number() OVER (ORDER BY bar_ts, symbol, bar_id) AS row_no,
       CASE WHEN row_no <= floor(count(*) OVER () * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split,
       dense_rank() OVER (ORDER BY symbol) - 1 AS symbol_index,
       log_return, range_rel, body_rel, ma_s, ma_l, ma_cross, volatility, rsi, atr_rel, bb_width, volume, r_next,
       CASE WHEN r_next <= -t2 THEN 'strong_sell' WHEN r_next <= -t1 THEN 'sell'
            WHEN r_next <= t1 THEN 'hold' WHEN r_next <= t2 THEN 'buy' ELSE 'strong_buy' END AS action
FROM {{labelled_dataset}} JOIN {{dynamic_thresholds}} USING (bar_interval)
WHERE bar_interval = '1h'
