-- Per booking currency: bookings, companies, revenue in that currency and in BRL.
SELECT currency,
    CAST(count(*) AS BIGINT) AS n_reservations,
    CAST(count(DISTINCT company_id) AS BIGINT) AS n_companies,
    round_even(sum(CASE WHEN regexp_full_match(total_price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                        THEN CAST(total_price AS DOUBLE) END) * 100, 0) / 100 AS revenue_local,
    round_even(sum(CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                        THEN CAST(total_price_brl AS DOUBLE) END) * 100, 0) / 100 AS revenue_brl
FROM reservations
GROUP BY currency
