-- Per booking engine with spelling variants merged: variants, bookings, companies, BRL revenue.
WITH r AS (
    SELECT booking_engine, company_id,
        nullif(lower(regexp_replace(booking_engine, '^\s+|\s+$', '', 'g')), '') AS engine_key,
        CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN CAST(total_price_brl AS DOUBLE) END AS price
    FROM reservations
)
SELECT engine_key,
    CAST(count(DISTINCT booking_engine) AS BIGINT) AS n_variants,
    CAST(count(*) AS BIGINT) AS n_reservations,
    CAST(count(DISTINCT company_id) AS BIGINT) AS n_companies,
    round_even(sum(price) * 100, 0) / 100 AS revenue_brl
FROM r GROUP BY engine_key
