-- uses: welch_tests
SELECT campaign_id,
       n1 AS engaged_touches, n2 AS other_touches,
       mean1 AS engaged_mean_lift, mean2 AS other_mean_lift,
       t_statistic, degrees_of_freedom, p_value, significant
FROM welch_tests
WHERE test = 'lift'
