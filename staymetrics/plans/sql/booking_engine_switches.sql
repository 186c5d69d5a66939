-- Per company, how often a booking's engine differs from the previous booking's.
WITH b AS (
    SELECT DISTINCT ON (id) id, company_id, reservation_date, booking_engine
    FROM reservations WHERE booking_engine IS NOT NULL
),
o AS (
    SELECT company_id, booking_engine,
        lag(booking_engine) OVER (PARTITION BY company_id ORDER BY reservation_date, id) AS prev,
        row_number() OVER (PARTITION BY company_id ORDER BY reservation_date, id) AS rn,
        row_number() OVER (PARTITION BY company_id ORDER BY reservation_date DESC, id DESC) AS rn_desc
    FROM b
)
SELECT company_id,
    CAST(count(*) AS BIGINT) AS n_bookings,
    CAST(count(DISTINCT booking_engine) AS BIGINT) AS n_engines,
    CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> booking_engine) AS BIGINT) AS n_switches,
    max(booking_engine) FILTER (WHERE rn = 1) AS first_engine,
    max(booking_engine) FILTER (WHERE rn_desc = 1) AS last_engine
FROM o
GROUP BY company_id
