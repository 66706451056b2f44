SELECT index_id, count(*) AS n_symbols, avg(abs(change_pct)) AS avg_volatility, max(abs(change_pct)) AS max_volatility,
       CASE WHEN avg_volatility > 3 THEN 'high' WHEN avg_volatility < 1 THEN 'low' END AS risk_flag
FROM {{quoted_constituents}}
WHERE price > 0 AND change_pct IS NOT NULL
GROUP BY index_id
