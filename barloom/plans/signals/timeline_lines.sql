-- Every line of every index at every time of the index's lead symbol.
WITH lines AS {{load_index_weights}},
ticks AS (
    SELECT DISTINCT index_id, bar_ts AS signal_ts
    FROM (SELECT index_id, first(symbol ORDER BY line_no) AS symbol FROM lines GROUP BY index_id)
    JOIN {{complete_bars}} USING (symbol)
    WHERE bar_interval = '1h'
)
SELECT * FROM ticks JOIN lines USING (index_id)
