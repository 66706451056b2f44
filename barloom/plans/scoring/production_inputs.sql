SELECT generate_subscripts(feature_columns, 1)::INT - 1 AS input_no, unnest(feature_columns) AS input_name
FROM model_bundles
WHERE stage = 'Production'
