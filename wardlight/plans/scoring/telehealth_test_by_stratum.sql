-- uses: welch_tests
SELECT chronic_condition_flag, tenure_years,
       n1 AS adopters, n2 AS non_adopters, mean1 AS adopter_mean, mean2 AS non_adopter_mean,
       t_statistic, degrees_of_freedom, p_value, significant
FROM welch_tests
WHERE test = 'strata'
