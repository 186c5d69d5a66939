-- BRL revenue per booking currency, as published by the example SQL job.
SELECT currency, CAST(count(*) AS BIGINT) AS n_reservations,
    round_even(sum(TRY_CAST(total_price_brl AS DOUBLE)) * 100, 0) / 100 AS revenue_brl
FROM reservations
GROUP BY currency
