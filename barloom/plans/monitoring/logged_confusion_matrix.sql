SELECT model_name, actual_action, predicted_action, count(*) AS n,
       n / sum(n) OVER (PARTITION BY model_name, actual_action) AS share_of_actual,
       n / sum(n) OVER (PARTITION BY model_name, predicted_action) AS share_of_predicted
FROM {{prediction_outcomes}}
GROUP BY model_name, actual_action, predicted_action
