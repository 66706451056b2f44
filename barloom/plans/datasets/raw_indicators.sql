-- All indicators, with the standard windows, of every bar that has a time.
WITH steps AS (
    SELECT *, close_px AS c, lag(close_px) OVER (PARTITION BY symbol, bar_interval ORDER BY bar_ts, bar_id) AS p,
           greatest(abs(high_px - low_px), abs(high_px - p), abs(low_px - p)) AS true_range
    FROM {{finite_bars}}
    WHERE bar_ts IS NOT NULL
),
means AS (
    SELECT *,
           row_number() OVER series AS seq,
           lead(bar_ts) OVER series AS next_ts,
           (lead(c) OVER series - c) / nullif(c, 0) AS r_next,
           CASE count(c) OVER last5 WHEN 5 THEN avg(c) OVER last5 END AS ma_s,
           CASE count(c) OVER last20 WHEN 20 THEN avg(c) OVER last20 END AS ma_l,
           CASE count(c) OVER last20 WHEN 20 THEN stddev_pop(c) OVER last20 END AS volatility,
           CASE count(c - p) OVER last14 WHEN 14 THEN avg(greatest(c - p, 0)) OVER last14 END AS avg_gain,
           CASE count(c - p) OVER last14 WHEN 14 THEN avg(greatest(p - c, 0)) OVER last14 END AS avg_loss,
           CASE count(true_range) OVER last14 WHEN 14 THEN avg(true_range) OVER last14 END AS atr
    FROM steps
    WINDOW series AS (PARTITION BY symbol, bar_interval ORDER BY bar_ts, bar_id),
           last5 AS (PARTITION BY symbol, bar_interval ORDER BY bar_ts, bar_id ROWS 4 PRECEDING),
           last14 AS (PARTITION BY symbol, bar_interval ORDER BY bar_ts, bar_id ROWS 13 PRECEDING),
           last20 AS (PARTITION BY symbol, bar_interval ORDER BY bar_ts, bar_id ROWS 19 PRECEDING)
)
SELECT *,
       CASE WHEN c > 0 AND p > 0 THEN ln(c) - ln(p) END AS log_return,
       (high_px - low_px) / nullif(c, 0) AS range_rel,
       (c - open_px) / nullif(c, 0) AS body_rel,
       (ma_s - ma_l) / nullif(ma_l, 0) AS ma_cross,
       100 - 100 / (1 + (avg_gain + 1e-9) / (avg_loss + 1e-9)) AS rsi,
       atr / nullif(c, 0) AS atr_rel,
       4 * volatility / nullif(ma_l, 0) AS bb_width
FROM means
