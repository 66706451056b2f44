WITH asked AS (SELECT DISTINCT ON (request_id) * FROM vector_requests),
items AS (
    SELECT request_id, symbols, model_version,
           generate_subscripts(features_list, 1)::INT - 1 AS item_index, unnest(features_list) AS vector
    FROM asked JOIN model_bundles ON stage = 'Production'
    WHERE len(features_list) = len([
        given FOR given IN features_list
        IF len(given) = len(feature_columns) AND len([x FOR x IN given IF isfinite(x)]) = len(given)])
),
inputs AS (
    SELECT [request_id, item_index] AS item,
           generate_subscripts(vector, 1) - 1 AS input_no, unnest(vector) AS input_value
    FROM items
)
SELECT request_id, coalesce(items.item_index, -1) AS item_index,
       CASE WHEN vector IS NULL THEN 'invalid' ELSE 'ok' END AS status,
       items.symbols[items.item_index + 1] AS symbol,
       action, confidence, p_strong_sell, p_sell, p_hold, p_buy, p_strong_buy, model_version
FROM asked
LEFT JOIN items USING (request_id)
LEFT JOIN {{production_softmax}} ON item = [request_id, items.item_index]
