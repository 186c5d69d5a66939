-- Change in BRL revenue from month to month, over every company in every month.
WITH monthly AS (
    SELECT company_id, CAST(date_trunc('month', reservation_date) AS DATE) AS month, coalesce(sum(CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(total_price_brl AS DOUBLE) END), 0) AS revenue
    FROM reservations GROUP BY ALL
),
months AS (
    SELECT month FROM monthly UNION SELECT CAST(month + INTERVAL 1 MONTH AS DATE) FROM monthly
),
changes AS (
    SELECT
        m.month, c.first_month,
        now.revenue AS now, last.revenue AS before,
        coalesce(now.revenue, 0) - coalesce(last.revenue, 0) AS change
    FROM months m
    CROSS JOIN (SELECT company_id, min(month) AS first_month FROM monthly GROUP BY company_id) c
    LEFT JOIN monthly now ON now.company_id = c.company_id AND now.month = m.month
    LEFT JOIN monthly last ON last.company_id = c.company_id AND last.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
)
SELECT
    month,
    round_even(coalesce(sum(before), 0) * 100, 0) / 100 AS previous_revenue,
    round_even(coalesce(sum(change) FILTER (WHERE now IS NOT NULL AND month = first_month), 0) * 100, 0) / 100 AS new_revenue,
    round_even(coalesce(sum(change) FILTER (WHERE now IS NOT NULL AND before IS NULL AND month > first_month), 0) * 100, 0) / 100 AS returned_revenue,
    round_even(coalesce(sum(change) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL AND change > 0), 0) * 100, 0) / 100 AS grown_revenue,
    round_even(coalesce(sum(change) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL AND change < 0), 0) * 100, 0) / 100 AS shrunk_revenue,
    round_even(coalesce(sum(change) FILTER (WHERE now IS NULL AND before IS NOT NULL), 0) * 100, 0) / 100 AS lost_revenue,
    round_even(coalesce(sum(now), 0) * 100, 0) / 100 AS revenue,
    count(*) FILTER (WHERE now IS NOT NULL AND month = first_month) AS n_new,
    count(*) FILTER (WHERE now IS NOT NULL AND before IS NULL AND month > first_month) AS n_returned,
    count(*) FILTER (WHERE now IS NULL AND before IS NOT NULL) AS n_lost
FROM changes
GROUP BY month
