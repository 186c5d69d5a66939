-- The sales scorecard of every month end, each from the bookings recorded by then.
WITH month_ends AS (
    SELECT DISTINCT last_day(created_at) AS as_of FROM reservations
),
sales AS (
    SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(total_price_brl AS DOUBLE) END AS price FROM reservations) WHERE price < 100000
),
known AS (
    SELECT m.as_of, s.*, date_diff('day', CAST(s.reservation_date AS DATE), m.as_of) AS d
    FROM month_ends m JOIN sales s ON s.created_at < m.as_of + INTERVAL 1 DAY
    WHERE s.company_id IN (SELECT company_id FROM companies)
)
SELECT
    as_of, company_id,
    bool_or(id_pixel_event IS NOT NULL) AS has_pixel,
    arg_max_null(booking_engine, (reservation_date, booking_engine IS NOT NULL, booking_engine)) AS booking_engine,
    count(*) AS n_sales,
    round_even(sum(price) * 100, 0) / 100 AS revenue,
    count(*) FILTER (WHERE d <= 30) AS n_sales_30d,
    round_even(coalesce(sum(price) FILTER (WHERE d <= 30), 0) * 100, 0) / 100 AS revenue_30d,
    count(*) FILTER (WHERE d <= 90) AS n_sales_90d,
    round_even(coalesce(sum(price) FILTER (WHERE d <= 90), 0) * 100, 0) / 100 AS revenue_90d
FROM known
GROUP BY ALL
