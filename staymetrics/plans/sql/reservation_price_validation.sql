-- Reservation money texts that are not plain decimal numbers, one row per row and column.
SELECT id, 'total_price' AS column_name, total_price AS raw_value FROM reservations
WHERE total_price IS NOT NULL AND NOT regexp_full_match(total_price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
UNION ALL
SELECT id, 'total_price_brl', total_price_brl FROM reservations
WHERE total_price_brl IS NOT NULL AND NOT regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
