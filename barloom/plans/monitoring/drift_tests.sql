-- The exact probability follows the mass of the lattice paths that stay inside the band, step by step.
WITH RECURSIVE counts AS (
    SELECT run, feature, round(value, 9) AS rounded, count(*) FILTER (is_older) AS older, count(*) - older AS newer
    FROM {{drift_sides}} UNPIVOT (value FOR feature IN (
        log_return, range_rel, body_rel, ma_s, ma_l, ma_cross, volatility, rsi, atr_rel, bb_width, volume))
    GROUP BY run, feature, rounded
),
gaps AS (
    SELECT run, feature, sum(older) OVER whole::BIGINT AS n, sum(newer) OVER whole::BIGINT AS m,
           abs(sum(older) OVER so_far * m - sum(newer) OVER so_far * n)::BIGINT AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY run, feature), so_far AS (PARTITION BY run, feature ORDER BY rounded)
),
tests AS (SELECT run, feature, n, m, max(gap) AS gap FROM gaps GROUP BY run, feature, n, m),
inside(n, m, gap, i, j, mass) AS (
    SELECT DISTINCT n, m, gap, 0, 0, 1::DOUBLE FROM tests WHERE greatest(n, m) <= 10000
    UNION ALL
    SELECT n, m, gap, i + east, j + 1 - east, sum(mass * if(east = 1, n - i, m - j) / (n + m - i - j))
    FROM (SELECT *, unnest([0, 1]) AS east FROM inside)
    WHERE i + east <= n AND j + 1 - east <= m AND abs((i + east) * m - (j + 1 - east) * n) < gap
    GROUP BY 1, 2, 3, 4, 5
),
measured AS (
    SELECT *, gap / nullif(n * m, 0) AS ks_stat, ks_stat * sqrt(n * m / (n + m)) AS z
    FROM tests LEFT JOIN (SELECT n, m, gap, mass FROM inside WHERE i = n AND j = m) USING (n, m, gap)
)
SELECT run, feature, n AS n_ref, m AS n_cur, ks_stat,
       CASE WHEN ks_stat IS NULL THEN NULL
            WHEN greatest(n, m) <= 10000 THEN 1 - coalesce(mass, 0)
            WHEN z < 0.2 THEN 1
            ELSE 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN generate_series(1, 100)])
       END AS p_value,
       coalesce(p_value < 0.05, false) AS drift_flag
FROM measured
