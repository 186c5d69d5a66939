-- Days from each company's creation to its earliest booking.
WITH first AS (SELECT company_id, min(reservation_date) AS first_reservation_date FROM reservations GROUP BY company_id)
SELECT c.company_id, c.created_at, f.first_reservation_date,
    CAST(date_diff('day', CAST(c.created_at AS DATE), CAST(f.first_reservation_date AS DATE)) AS INTEGER) AS days_to_first_sale
FROM companies c
LEFT JOIN first f ON f.company_id = c.company_id
