-- uses: scores_by_date
SELECT * FROM scores_by_date JOIN dim_patients USING (patient_id) WHERE as_of_date = '2026-08-08'
