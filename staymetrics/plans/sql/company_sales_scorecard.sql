-- Every company's lifetime and trailing 30/90-day sales below 100000 BRL as of 2024-12-31.
WITH sales AS (
    SELECT * FROM (
        SELECT
            id,
            company_id,
            reservation_date,
            booking_engine,
            id_pixel_event,
            CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 THEN CAST(total_price_brl AS DOUBLE) END AS price,
            date_diff('day', CAST(reservation_date AS DATE), DATE '2024-12-31') AS d
        FROM reservations
    ) WHERE price < 100000
),
per_company AS (
    SELECT
        company_id,
        bool_or(id_pixel_event IS NOT NULL) AS has_pixel,
        arg_max_null(booking_engine, (reservation_date, id)) AS booking_engine,
        count(*) AS n_sales,
        sum(price) AS revenue,
        count(*) FILTER (WHERE d <= 30) AS n_sales_30d,
        coalesce(sum(price) FILTER (WHERE d <= 30), 0) AS revenue_30d,
        count(*) FILTER (WHERE d <= 90) AS n_sales_90d,
        coalesce(sum(price) FILTER (WHERE d <= 90), 0) AS revenue_90d
    FROM sales
    GROUP BY company_id
)
SELECT
    c.company_id,
    coalesce(p.has_pixel, false) AS has_pixel,
    p.booking_engine,
    CAST(coalesce(p.n_sales, 0) AS BIGINT) AS n_sales,
    round_even(p.revenue * 100, 0) / 100 AS revenue,
    CAST(coalesce(p.n_sales_30d, 0) AS BIGINT) AS n_sales_30d,
    round_even(coalesce(p.revenue_30d, 0) * 100, 0) / 100 AS revenue_30d,
    CAST(coalesce(p.n_sales_90d, 0) AS BIGINT) AS n_sales_90d,
    round_even(coalesce(p.revenue_90d, 0) * 100, 0) / 100 AS revenue_90d
FROM companies c
LEFT JOIN per_company p ON p.company_id = c.company_id
