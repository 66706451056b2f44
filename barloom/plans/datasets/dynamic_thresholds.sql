WITH quantiles AS (
    SELECT bar_interval, count(r_next) AS n_returns, list_sort(list(abs(r_next)) FILTER (r_next IS NOT NULL)) AS moves,
           [moves[floor(place)::INT + 1] + place % 1 * (moves[ceil(place)::INT + 1] - moves[floor(place)::INT + 1])
            FOR place IN [0.4::DOUBLE * (n_returns - 1), 0.8::DOUBLE * (n_returns - 1)]] AS found
    FROM (SELECT DISTINCT bar_interval FROM bars) LEFT JOIN {{forward_labels}} USING (bar_interval)
    GROUP BY bar_interval
)
SELECT bar_interval, n_returns,
       CASE WHEN n_returns < 10 THEN 0.001 ELSE found[1] END AS t1,
       CASE WHEN n_returns < 10 THEN 0.003 WHEN found[2] <= found[1] THEN 2 * found[1] ELSE found[2] END AS t2,
       0 < t1 AND t1 < t2 AS usable
FROM quantiles
