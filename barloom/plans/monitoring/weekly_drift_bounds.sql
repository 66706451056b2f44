WITH measured AS (
    SELECT bar_ts::DATE AS bar_day, feature, round(value, 9) AS rounded
    FROM (FROM {{labelled_dataset}} WHERE bar_interval = '1h') UNPIVOT (value FOR feature IN (
        log_return, range_rel, body_rel, ma_s, ma_l, ma_cross, volatility, rsi, atr_rel, bb_width, volume))
),
sundays AS (SELECT DISTINCT bar_day + (7 - dayofweek(bar_day))::INT AS run_date FROM measured),
bins AS (
    SELECT run_date, feature, floor(sign(rounded) * ln(1 + least(abs(rounded), 1e200) * 1e9) * 512) AS bin_no,
           count(*) FILTER (bar_day < run_date - 7) AS older, count(*) - older AS newer,
           min(rounded) = max(rounded) AS is_one_value
    FROM measured JOIN sundays ON bar_day >= run_date - 60 AND bar_day < run_date
    GROUP BY 1, 2, 3
),
gaps AS (
    SELECT *, sum(older) OVER whole::BIGINT AS n_ref, sum(newer) OVER whole::BIGINT AS n_cur,
           sum(older) OVER so_far / nullif(n_ref, 0) - sum(newer) OVER so_far / n_cur AS gap
    FROM bins
    WINDOW whole AS (PARTITION BY run_date, feature), so_far AS (PARTITION BY run_date, feature ORDER BY bin_no)
)
SELECT run_date, feature, n_ref, n_cur, max(abs(gap)) AS ks_at_least,
       max(if(is_one_value, abs(gap), greatest(abs(gap + newer / n_cur), abs(gap - older / n_ref)))) AS ks_at_most
FROM gaps
GROUP BY ALL
