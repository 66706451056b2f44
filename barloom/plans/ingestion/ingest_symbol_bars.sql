WITH kept AS (
    SELECT * FROM {{downloaded_bars}}
    QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY bar_ts DESC, row_no DESC)
        <= CASE bar_interval WHEN '5m' THEN 820 ELSE 220 END
)
SELECT symbol, bar_interval, row_number() OVER (PARTITION BY frame_id ORDER BY bar_ts, row_no) AS seq,
       frame_id, bar_ts, open_px, high_px, low_px, close_px, volume
FROM kept
