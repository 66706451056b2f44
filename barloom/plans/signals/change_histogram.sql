WITH placed AS (
    SELECT index_id, min(change_pct) OVER own AS lo, max(change_pct) OVER own AS hi,
           CASE WHEN lo = hi THEN 1 ELSE least(10, floor(10 * (change_pct - lo) / (hi - lo)) + 1) END AS place
    FROM {{quoted_constituents}}
    WHERE change_pct IS NOT NULL
    WINDOW own AS (PARTITION BY index_id)
)
SELECT index_id, bin_no, lo + (bin_no - 1) * (hi - lo) / 10 AS bin_low, lo + bin_no * (hi - lo) / 10 AS bin_high,
       count(*) FILTER (place = bin_no) AS n_symbols
FROM (SELECT *, unnest(generate_series(1, 10))::INT AS bin_no FROM placed)
GROUP BY index_id, bin_no, lo, hi
