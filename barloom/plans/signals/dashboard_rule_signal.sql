SELECT index_id, count(*) AS n, round(sum(weighted_score), 12) AS wss,
       CASE WHEN wss > 0.5 THEN 'BULLISH' WHEN wss < -0.5 THEN 'BEARISH' ELSE 'NEUTRAL' END AS stance,
       CASE WHEN wss > 0.5 THEN 'LONG /NQ' WHEN wss < -0.5 THEN 'SHORT /NQ' ELSE 'HOLD /NQ' END AS signal,
       CASE WHEN abs(wss) > 0.5 THEN 'High' ELSE 'Low' END AS confidence_level
FROM {{momentum_actions}}
GROUP BY index_id
