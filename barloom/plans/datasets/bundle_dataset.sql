WITH steps AS (
    SELECT bar_id, symbol, bar_ts, seq, c, p, true_range, log_return, range_rel, body_rel, volume, r_next,
           model_version, unnest(feature_params), unnest(label_params)
    FROM {{clean_indicators}} JOIN model_bundles ON stage = 'Staging'
    WHERE bar_interval = '1h'
),
means AS (
    SELECT *,
           avg(c) OVER (series ROWS window_small_ma - 1 PRECEDING) AS ma_s,
           avg(c) OVER (series ROWS window_large_ma - 1 PRECEDING) AS ma_l,
           stddev_pop(c) OVER (series ROWS window_volatility - 1 PRECEDING) AS volatility,
           avg(greatest(c - p, 0)) OVER (series ROWS window_rsi - 1 PRECEDING) AS gain,
           avg(greatest(p - c, 0)) OVER (series ROWS window_rsi - 1 PRECEDING) AS loss,
           avg(true_range) OVER (series ROWS window_atr - 1 PRECEDING) AS atr,
           4 * stddev_pop(c) OVER (series ROWS window_bb - 1 PRECEDING)
               / nullif(avg(c) OVER (series ROWS window_bb - 1 PRECEDING), 0) AS bb_width
    FROM steps
    WINDOW series AS (PARTITION BY model_version, symbol ORDER BY seq)
)
SELECT bar_id, model_version, symbol, bar_ts, log_return, range_rel, body_rel, ma_s, ma_l,
       (ma_s - ma_l) / nullif(ma_l, 0) AS ma_cross, volatility,
       100 - 100 / (1 + (gain + rsi_eps) / (loss + rsi_eps)) AS rsi,
       atr / nullif(c, 0) AS atr_rel, bb_width, volume, r_next,
       CASE WHEN r_next <= -threshold_t2 THEN 'strong_sell' WHEN r_next <= -threshold_t1 THEN 'sell'
            WHEN r_next <= threshold_t1 THEN 'hold' WHEN r_next <= threshold_t2 THEN 'buy'
            ELSE 'strong_buy' END AS action
FROM means
WHERE seq > greatest(window_large_ma, window_volatility, window_rsi, window_atr, window_bb)
  AND seq >= window_small_ma AND log_return + ma_cross + bb_width + r_next IS NOT NULL
