-- Per company and month: bookings, BRL revenue, human-sold revenue and its share.
WITH g AS (
    SELECT company_id, CAST(date_trunc('month', reservation_date) AS DATE) AS month,
        count(*) AS n_reservations,
        sum(price) AS revenue_brl,
        coalesce(sum(price) FILTER (WHERE user_id IS NOT NULL), 0) AS human_revenue_brl
    FROM (
        SELECT company_id, reservation_date, user_id,
            CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 THEN CAST(total_price_brl AS DOUBLE) END AS price
        FROM reservations
    )
    GROUP BY 1, 2
)
SELECT company_id, month, CAST(n_reservations AS BIGINT) AS n_reservations,
    round_even(revenue_brl * 100, 0) / 100 AS revenue_brl,
    round_even(human_revenue_brl * 100, 0) / 100 AS human_revenue_brl,
    round_even(CASE WHEN revenue_brl <> 0 THEN human_revenue_brl / revenue_brl END * 10000, 0) / 10000 AS human_share
FROM g
