SELECT index_id, symbol, price, change_pct, coalesce(weight, 0) AS weight,
       CASE WHEN change_pct > 2 THEN 'strong_buy' WHEN change_pct > 0.5 THEN 'buy'
            WHEN change_pct < -2 THEN 'strong_sell' WHEN change_pct < -0.5 THEN 'sell' ELSE 'hold' END AS action
FROM {{load_index_weights}} JOIN {{latest_quotes}} USING (symbol)
WHERE is_first AND bar_interval = '1h'
