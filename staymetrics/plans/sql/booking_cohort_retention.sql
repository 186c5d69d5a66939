-- Monthly booking cohorts of companies and how many still book in each later month.
WITH active AS (
    SELECT DISTINCT company_id, CAST(date_trunc('month', reservation_date) AS DATE) AS month FROM reservations
),
cohort AS (SELECT company_id, min(month) AS cohort_month FROM active GROUP BY company_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month,
    CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
    CAST(count(*) AS BIGINT) AS n_active,
    CAST(s.cohort_size AS BIGINT) AS cohort_size,
    round_even(count(*) / s.cohort_size * 10000, 0) / 10000 AS retention
FROM active a
JOIN cohort c USING (company_id)
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since, s.cohort_size
