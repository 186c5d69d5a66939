-- Approved, unchurned contracts with a live workflow add-on and its pricing plan.
SELECT c.company_id, p.name AS plan_name, f.approved_at, f.churned, f.churned_at
FROM contracts c
JOIN flow_contracts f ON f.flow_contract_id = c.flow_contract_id
JOIN flow_plans p ON p.flow_pricing_plan_id = f.flow_pricing_plan_id
WHERE c.approved = 'true' AND c.churn = 'false' AND c.has_flow = 'true'
  AND (f.churned = 'false' OR f.churned IS NULL)
