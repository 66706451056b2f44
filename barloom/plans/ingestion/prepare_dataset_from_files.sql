WITH bars AS (SELECT *, row_no AS bar_id FROM {{file_lines}})
SELECT symbol, bar_interval, bar_id AS row_no, * EXCLUDE (symbol, bar_interval, bar_id) FROM {{labelled_dataset}}
