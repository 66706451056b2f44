-- The columns of a gated retraining that do not depend on which model wins.
WITH members AS (SELECT DISTINCT index_id, upper(symbol) AS symbol FROM {{refresh_index_weights}}),
usable AS (SELECT symbol FROM {{audit_provider_frames}} WHERE status = 'ok' AND bar_interval = '1h'),
bars AS (
    SELECT seq AS bar_id, * FROM {{ingest_symbol_bars}}
    WHERE bar_interval = '1h' AND symbol IN (SELECT symbol FROM members)
)
SELECT index_id, count(*) AS total, count(*) FILTER (symbol IN (FROM usable)) AS saved,
       (SELECT count(*) FROM {{labelled_dataset}}) AS dataset_rows,
       (SELECT t1 FROM {{dynamic_thresholds}}) AS t1,
       (SELECT t2 FROM {{dynamic_thresholds}}) AS t2
FROM members
GROUP BY index_id
