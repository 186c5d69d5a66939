-- Per company, sales and BRL revenue in the 7, 30, 90 and 365 days up to 2024-12-31.
WITH sales AS (
    SELECT * FROM (
        SELECT company_id,
            CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 THEN CAST(total_price_brl AS DOUBLE) END AS price,
            date_diff('day', CAST(reservation_date AS DATE), DATE '2024-12-31') AS d
        FROM reservations
    ) WHERE price < 100000
)
SELECT
    company_id,
    CAST(count(*) FILTER (WHERE d <= 7) AS BIGINT) AS n_sales_7d,
    round_even(coalesce(sum(price) FILTER (WHERE d <= 7), 0) * 100, 0) / 100 AS revenue_7d,
    CAST(count(*) FILTER (WHERE d <= 30) AS BIGINT) AS n_sales_30d,
    round_even(coalesce(sum(price) FILTER (WHERE d <= 30), 0) * 100, 0) / 100 AS revenue_30d,
    CAST(count(*) FILTER (WHERE d <= 90) AS BIGINT) AS n_sales_90d,
    round_even(coalesce(sum(price) FILTER (WHERE d <= 90), 0) * 100, 0) / 100 AS revenue_90d,
    CAST(count(*) FILTER (WHERE d <= 365) AS BIGINT) AS n_sales_365d,
    round_even(coalesce(sum(price) FILTER (WHERE d <= 365), 0) * 100, 0) / 100 AS revenue_365d
FROM sales
GROUP BY company_id
