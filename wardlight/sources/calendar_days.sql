-- The date dimension of the default calendar.
SELECT d::DATE AS date_key,
       year(d)::INT AS year,
       month(d)::INT AS month,
       monthname(d) AS month_name,
       strftime(d, '%Y-%m') AS year_month,
       year(d) || '-Q' || quarter(d) AS quarter,
       dayname(d) AS day_of_week,
       isodow(d) > 5 AS is_weekend
FROM generate_series(DATE '2024-01-01', DATE '2026-08-08', INTERVAL 1 DAY) AS days(d)
