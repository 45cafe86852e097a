-- uses: patient_features
WITH eligible AS (
    SELECT *, (days_since_last_active >= 60)::INT AS disengaged
    FROM patient_features
    WHERE tenure_days >= 60
), shared AS (
    SELECT count(*) AS n,
           median(age) AS usual_age,
           median(avg_csat) AS usual_csat,
           median(chronic_condition_flag) AS usual_flag,
           list_sort(list_distinct(list(insurance_type)))[2:] AS insurances,
           list_sort(list_distinct(list(region)))[2:] AS regions
    FROM eligible
)
SELECT patient_id,
       disengaged,
       n / (2 * count(*) OVER (PARTITION BY disengaged)) AS class_weight,
       [coalesce(age, usual_age, 0), tenure_days, events_180d, avg_session_sec,
        distinct_active_days_180d, messages_180d, lab_views, telehealth_visits, no_shows,
        coalesce(avg_csat, usual_csat, 0), coalesce(chronic_condition_flag, usual_flag, 0)]
           || [if(v = insurance_type, 1e0, 0e0) FOR v IN insurances]
           || [if(v = eligible.region, 1e0, 0e0) FOR v IN regions] AS inputs,
       ['age', 'tenure_days', 'events_180d', 'avg_session_sec', 'distinct_active_days_180d',
        'messages_180d', 'lab_views', 'telehealth_visits', 'no_shows', 'avg_csat',
        'chronic_condition_flag']
           || ['insurance_type_' || v FOR v IN insurances]
           || ['region_' || v FOR v IN regions] AS input_names
FROM eligible, shared
