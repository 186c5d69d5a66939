-- The recent sales split as published: three calendar months before 2024-12-31, human against bot.
WITH recent AS (
    SELECT
        company_id,
        user_id,
        CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN CAST(total_price_brl AS DOUBLE) END AS price
    FROM reservations
    WHERE reservation_date >= CAST(DATE '2024-12-31' - INTERVAL 3 MONTH AS TIMESTAMP)
)
SELECT
    company_id,
    CAST(count(*) AS BIGINT) AS n_reservations,
    round_even(sum(price) FILTER (WHERE user_id IS NOT NULL) * 100, 0) / 100 AS human_revenue,
    round_even(sum(price) FILTER (WHERE user_id IS NULL) * 100, 0) / 100 AS bot_revenue,
    round_even(sum(price) * 100, 0) / 100 AS total_revenue
FROM recent
GROUP BY company_id
