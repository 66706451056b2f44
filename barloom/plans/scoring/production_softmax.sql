-- The production model's verdict on each item of a table inputs(item, input_no, input_value).
WITH by_class AS (
    SELECT unnest(classes) AS class, unnest(intercepts) AS intercept, unnest(coefficients) AS weights
    FROM model_bundles
    WHERE stage = 'Production'
),
terms AS (
    SELECT class, intercept, generate_subscripts(weights, 1) - 1 AS input_no, unnest(weights) AS weight FROM by_class
),
odds AS (
    SELECT item, class, intercept + sum(weight * input_value) AS logit,
           exp(logit - max(logit) OVER (PARTITION BY item)) AS odd
    FROM inputs JOIN terms USING (input_no)
    GROUP BY item, class, intercept
)
SELECT item, first(class ORDER BY odd DESC, class) AS action, max(odd) / sum(odd) AS confidence,
       sum(odd) FILTER (class = 'strong_sell') / sum(odd) AS p_strong_sell,
       sum(odd) FILTER (class = 'sell') / sum(odd) AS p_sell,
       sum(odd) FILTER (class = 'hold') / sum(odd) AS p_hold,
       sum(odd) FILTER (class = 'buy') / sum(odd) AS p_buy,
       sum(odd) FILTER (class = 'strong_buy') / sum(odd) AS p_strong_buy
FROM odds
GROUP BY item
