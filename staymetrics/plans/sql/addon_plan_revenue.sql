-- Bookings of companies in each month of an add-on contract, by plan.
WITH live AS (
    SELECT k.company_id, f.flow_pricing_plan_id, f.approved_at, CASE WHEN f.churned = 'true' THEN f.churned_at ELSE TIMESTAMP '9999-01-01' END AS ended_at
    FROM contracts k JOIN flow_contracts f ON f.flow_contract_id = k.flow_contract_id
    WHERE k.approved = 'true' AND k.has_flow = 'true' AND f.approved_at IS NOT NULL
      AND (f.churned IS DISTINCT FROM 'true' OR f.churned_at IS NOT NULL)
),
bookings AS (
    SELECT company_id, date_trunc('month', reservation_date) AS month, CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(total_price_brl AS DOUBLE) END AS price FROM reservations
)
SELECT
    p.flow_pricing_plan_id, p.name AS plan_name, CAST(b.month AS DATE) AS month,
    count(DISTINCT b.company_id) AS n_companies, count(*) AS n_reservations, round_even(sum(b.price) * 100, 0) / 100 AS revenue_brl
FROM bookings b CROSS JOIN flow_plans p
WHERE EXISTS (
    SELECT 1 FROM live l
    WHERE l.company_id = b.company_id AND l.flow_pricing_plan_id = p.flow_pricing_plan_id
      AND greatest(l.approved_at, b.month) < least(l.ended_at, b.month + INTERVAL 1 MONTH)
)
GROUP BY ALL
