WITH indices AS (SELECT index_id, count(DISTINCT upper(symbol)) AS num_symbols FROM index_weights GROUP BY index_id)
SELECT index_id, round(coalesce(sum(contrib), 0), 12) AS wss,
       CASE WHEN wss >= 0.5 THEN 'BUY /NQ' WHEN wss <= -0.5 THEN 'SELL /NQ' ELSE 'HOLD' END AS signal,
       count(contrib) AS n, num_symbols
FROM indices LEFT JOIN {{wss_breakdown}} USING (index_id)
GROUP BY index_id, num_symbols
