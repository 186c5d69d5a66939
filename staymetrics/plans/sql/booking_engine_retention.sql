-- Companies that book through an engine again 1, 3 and 6 months after their first month with it.
WITH used AS (
    SELECT DISTINCT booking_engine, company_id, CAST(date_trunc('month', reservation_date) AS DATE) AS month FROM reservations
),
firsts AS (
    SELECT booking_engine, company_id, min(month) AS first_month FROM used GROUP BY ALL
)
SELECT
    f.booking_engine, f.first_month,
    count(DISTINCT f.company_id) AS n_companies,
    CASE WHEN last_day(f.first_month + INTERVAL 1 MONTH) <= DATE '2024-12-31' THEN count(*) FILTER (WHERE u.month = f.first_month + INTERVAL 1 MONTH) / count(DISTINCT f.company_id) END AS retained_1m,
    CASE WHEN last_day(f.first_month + INTERVAL 3 MONTH) <= DATE '2024-12-31' THEN count(*) FILTER (WHERE u.month = f.first_month + INTERVAL 3 MONTH) / count(DISTINCT f.company_id) END AS retained_3m,
    CASE WHEN last_day(f.first_month + INTERVAL 6 MONTH) <= DATE '2024-12-31' THEN count(*) FILTER (WHERE u.month = f.first_month + INTERVAL 6 MONTH) / count(DISTINCT f.company_id) END AS retained_6m
FROM firsts f JOIN used u ON u.company_id = f.company_id AND u.booking_engine IS NOT DISTINCT FROM f.booking_engine
GROUP BY f.booking_engine, f.first_month
