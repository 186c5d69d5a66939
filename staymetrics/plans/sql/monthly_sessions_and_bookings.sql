-- Per company and month: distinct support sessions, distinct bookings and bookings per session.
WITH s AS (
    SELECT company_id, CAST(date_trunc('month', attendance_created_at) AS DATE) AS month,
        CAST(count(DISTINCT attendance_id) AS BIGINT) AS n_sessions
    FROM attendance_conversations
    WHERE attendance_created_at IS NOT NULL AND attendance_id IS NOT NULL
    GROUP BY 1, 2
), b AS (
    SELECT company_id, CAST(date_trunc('month', reservation_date) AS DATE) AS month,
        CAST(count(DISTINCT id) AS BIGINT) AS n_bookings
    FROM reservations
    WHERE reservation_date IS NOT NULL AND id IS NOT NULL
    GROUP BY 1, 2
)
SELECT coalesce(s.company_id, b.company_id) AS company_id,
    coalesce(s.month, b.month) AS month,
    coalesce(s.n_sessions, 0) AS n_sessions,
    coalesce(b.n_bookings, 0) AS n_bookings,
    CASE WHEN coalesce(s.n_sessions, 0) > 0
         THEN round_even(coalesce(b.n_bookings, 0) / s.n_sessions * 10000, 0) / 10000 END AS bookings_per_session
FROM s FULL OUTER JOIN b
    ON s.company_id IS NOT DISTINCT FROM b.company_id AND s.month = b.month
