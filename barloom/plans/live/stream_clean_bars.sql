WITH bars AS (SELECT {'sent_at': sent_at, 'delivery_id': delivery_id} AS bar_id, * FROM bar_feed)
SELECT symbol, bar_interval, bar_ts, bar_id.delivery_id, bar_id.sent_at, open_px, high_px, low_px, close_px, volume
FROM {{session_bars}}
QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, bar_ts ORDER BY bar_id DESC) = 1
