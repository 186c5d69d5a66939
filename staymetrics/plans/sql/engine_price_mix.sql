-- Per booking engine and currency: bookings and their share of the engine's bookings.
SELECT booking_engine, currency, CAST(n AS BIGINT) AS n_reservations,
    round_even(n / sum(n) OVER (PARTITION BY booking_engine) * 10000, 0) / 10000 AS share
FROM (SELECT booking_engine, currency, count(*) AS n FROM reservations GROUP BY 1, 2)
