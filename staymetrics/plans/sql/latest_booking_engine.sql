-- Per company, the engine of its latest sale below 100000 BRL and how many engines tie there.
WITH sales AS (
    SELECT id, company_id, reservation_date, booking_engine
    FROM reservations
    WHERE CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
               THEN CAST(total_price_brl AS DOUBLE) END < 100000
),
latest AS (SELECT company_id, max(reservation_date) AS latest_reservation_date FROM sales GROUP BY company_id)
SELECT
    l.company_id,
    l.latest_reservation_date,
    arg_max_null(s.booking_engine, s.id) AS booking_engine,
    CAST(count(DISTINCT coalesce(s.booking_engine, chr(0))) AS BIGINT) AS n_tied
FROM latest l
JOIN sales s ON s.company_id = l.company_id AND s.reservation_date = l.latest_reservation_date
GROUP BY l.company_id, l.latest_reservation_date
