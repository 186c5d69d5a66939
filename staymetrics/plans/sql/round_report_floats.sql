-- Each reservation's BRL price rounded half-to-even to cents.
SELECT id, currency,
    round_even(CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    THEN CAST(total_price_brl AS DOUBLE) END * 100, 0) / 100 AS price_rounded
FROM reservations
