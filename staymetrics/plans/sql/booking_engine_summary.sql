-- Pixel-tracked bookings of known companies per booking engine.
WITH settings AS (
    SELECT company_id, CASE WHEN json_valid(json) THEN json END AS doc FROM companies
),
known AS (
    SELECT
        company_id,
        CASE WHEN json_type(doc, '$.disabled') NOT IN ('OBJECT', 'ARRAY', 'NULL')
             THEN json_extract_string(doc, '$.disabled') END AS disabled
    FROM settings
),
tracked AS (
    SELECT
        r.booking_engine,
        r.company_id,
        r.created_at,
        CASE WHEN regexp_full_match(r.total_price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN CAST(r.total_price AS DOUBLE) END AS price,
        (k.disabled IS NULL OR k.disabled = 'false') AS enabled
    FROM reservations r
    JOIN known k ON k.company_id = r.company_id
    WHERE r.company_id NOT LIKE '%.%' AND r.id_pixel_event IS NOT NULL
)
SELECT
    coalesce(booking_engine, 'Não identificado') AS booking_engine,
    min(created_at) AS first_reservation_at,
    max(created_at) AS last_reservation_at,
    CAST(count(*) AS BIGINT) AS n_reservations,
    CAST(count(DISTINCT company_id) AS BIGINT) AS n_companies,
    list_sort(list(DISTINCT company_id)) AS company_ids,
    CAST(count(DISTINCT CASE WHEN enabled THEN company_id END) AS BIGINT) AS n_enabled_companies,
    round_even(coalesce(sum(price), 0) * 100, 0) / 100 AS revenue
FROM tracked
GROUP BY booking_engine
