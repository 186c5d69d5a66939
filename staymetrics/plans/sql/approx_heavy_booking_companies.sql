-- Companies holding at least 1% of all bookings, with their booking counts.
SELECT company_id, CAST(count(*) AS BIGINT) AS approx_count
FROM reservations
GROUP BY company_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM reservations)
