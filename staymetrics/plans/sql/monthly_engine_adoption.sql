-- Per month and booking engine: bookings, companies, pixel-tracked bookings and BRL revenue.
SELECT CAST(date_trunc('month', reservation_date) AS DATE) AS month, booking_engine,
    CAST(count(*) AS BIGINT) AS n_reservations,
    CAST(count(DISTINCT company_id) AS BIGINT) AS n_companies,
    CAST(count(id_pixel_event) AS BIGINT) AS n_pixel,
    round_even(sum(CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                        THEN CAST(total_price_brl AS DOUBLE) END) * 100, 0) / 100 AS revenue_brl
FROM reservations
GROUP BY 1, 2
