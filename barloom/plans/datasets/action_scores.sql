SELECT *
FROM (VALUES ('strong_sell', -2), ('sell', -1), ('hold', 0), ('buy', 1), ('strong_buy', 2)) AS known(action, score)
