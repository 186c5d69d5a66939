-- Per pricing plan, add-on contracts, churned and live counts, and the median days to churn.
SELECT f.flow_pricing_plan_id, p.name AS plan_name,
    CAST(count(*) AS BIGINT) AS n_contracts,
    CAST(count(*) FILTER (WHERE f.churned = 'true') AS BIGINT) AS n_churned,
    CAST(count(*) FILTER (WHERE f.churned = 'false' OR f.churned IS NULL) AS BIGINT) AS n_live,
    median(CAST(date_diff('day', CAST(f.approved_at AS DATE), CAST(f.churned_at AS DATE)) AS DOUBLE))
        FILTER (WHERE f.churned = 'true') AS median_days_to_churn
FROM flow_contracts f
LEFT JOIN flow_plans p ON p.flow_pricing_plan_id = f.flow_pricing_plan_id
GROUP BY f.flow_pricing_plan_id, p.name
