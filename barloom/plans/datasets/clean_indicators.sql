-- The same over the complete bars, with the action under the standard thresholds.
WITH usable AS {{complete_bars}}
SELECT *,
       CASE WHEN r_next <= -0.003::DOUBLE THEN 'strong_sell' WHEN r_next <= -0.001::DOUBLE THEN 'sell'
            WHEN r_next <= 0.001::DOUBLE THEN 'hold' WHEN r_next <= 0.003::DOUBLE THEN 'buy'
            WHEN r_next IS NOT NULL THEN 'strong_buy' END AS action,
       seq > 20 AND log_return + range_rel + body_rel + ma_cross + rsi + atr_rel + bb_width IS NOT NULL AS scorable
FROM (WITH bars AS (FROM usable) FROM {{raw_indicators}})
