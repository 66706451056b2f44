SELECT index_id, action, count(DISTINCT symbol) AS n_symbols,
       n_symbols / sum(n_symbols) OVER (PARTITION BY index_id) AS share
FROM {{wss_breakdown}}
GROUP BY index_id, action
