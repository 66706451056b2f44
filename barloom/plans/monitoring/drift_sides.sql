-- The rows of a table named tested, each run of it cut in time after its first 70%.
SELECT *,
       row_number() OVER (PARTITION BY run ORDER BY bar_ts, symbol, bar_id)
           <= floor(count(*) OVER (PARTITION BY run) * 0.7::DOUBLE) AS is_older
FROM tested
