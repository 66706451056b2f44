WITH delivered AS {{stream_clean_bars}},
bars AS (SELECT delivery_id AS bar_id, * FROM delivered)
SELECT * EXCLUDE (polarity) FROM {{latest_quotes}}
