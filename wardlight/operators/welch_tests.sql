-- All of the library's Welch tests. The p-value is the regularized incomplete beta function,
-- summed as a series from whichever end converges fast.
-- uses: patient_scores, patient_visits, touch_windows
WITH observations AS (
    SELECT 'telehealth' AS test
    UNION ALL BY NAME
    SELECT 'telehealth' AS test, telehealth_visits > 0 AS in_first, engagement_score AS value
    FROM patient_scores JOIN patient_visits USING (patient_id)
    UNION ALL BY NAME
    SELECT 'strata' AS test, chronic_condition_flag, (tenure_days // 365)::INT AS tenure_years,
           telehealth_visits > 0 AS in_first, engagement_score AS value
    FROM patient_scores JOIN patient_visits USING (patient_id)
    WHERE engagement_score IS NOT NULL
    UNION ALL BY NAME
    SELECT 'lift' AS test, campaign_id, engaged_flag IS TRUE AS in_first, lift AS value
    FROM touch_windows
), statistics AS (
    SELECT test, chronic_condition_flag, tenure_years, campaign_id,
           count(value) FILTER (in_first) AS n1,
           count(value) FILTER (NOT in_first) AS n2,
           avg(value) FILTER (in_first) AS mean1,
           avg(value) FILTER (NOT in_first) AS mean2,
           var_samp(value) FILTER (in_first) / n1 AS v1,
           var_samp(value) FILTER (NOT in_first) / n2 AS v2,
           (mean1 - mean2) / sqrt(nullif(v1 + v2, 0)) AS t_statistic,
           nullif(v1 + v2, 0) ** 2 / (v1 ** 2 / (n1 - 1) + v2 ** 2 / (n2 - 1)) AS degrees_of_freedom
    FROM observations
    GROUP BY 1, 2, 3, 4
), arguments AS (
    SELECT *,
           t_statistic ** 2 / (t_statistic ** 2 + degrees_of_freedom) AS distance,
           distance > 0.02 AS from_tail,
           if(from_tail, 1 - distance, distance) AS x,
           if(from_tail, degrees_of_freedom / 2, 0.5) AS a,
           if(from_tail, 0.5, degrees_of_freedom / 2) AS b
    FROM statistics
), areas AS (
    SELECT *,
           list_sum([exp(lgamma(a + b + k) - lgamma(a + 1 + k) - lgamma(b)
                         + (a + k) * ln(nullif(x, 0)) + b * ln(1 - x)) FOR k IN range(2000)])
                             AS area,
           CASE WHEN from_tail THEN area WHEN x = 0 THEN 1 ELSE 1 - area END AS p
    FROM arguments
)
SELECT *, if(p < 1e-12, 0, p) AS p_value, p < 0.05 AS significant FROM areas
