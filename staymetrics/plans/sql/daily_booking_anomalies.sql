-- Company-days whose booking count is over three standard deviations above the previous 28 days.
WITH per_day AS (
    SELECT company_id, CAST(reservation_date AS DATE) AS day, count(*) AS n
    FROM reservations GROUP BY 1, 2
),
baseline AS (
    SELECT p.company_id, p.day, p.n,
        coalesce(sum(b.n), 0) / 28.0 AS mean,
        coalesce(sum(b.n * b.n), 0) / 28.0 AS mean_sq
    FROM per_day p
    LEFT JOIN per_day b ON b.company_id = p.company_id AND b.day >= p.day - 28 AND b.day <= p.day - 1
    GROUP BY p.company_id, p.day, p.n
),
scored AS (
    SELECT company_id, day, n, mean, sqrt(greatest(mean_sq - mean * mean, 0)) AS std FROM baseline
)
SELECT company_id, day, CAST(n AS BIGINT) AS n,
    round_even(mean * 10000, 0) / 10000 AS mean,
    round_even(std * 10000, 0) / 10000 AS std,
    coalesce(std > 0 AND (n - mean) / std > 3, false) AS anomaly
FROM scored
