-- Rows whose reference matches no key of the referenced table, per table and column.
SELECT 'reservations' AS table_name, 'company_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(*) FILTER (WHERE company_id NOT IN (SELECT company_id FROM companies)) AS BIGINT) AS n_orphans
FROM reservations WHERE company_id IS NOT NULL
UNION ALL
SELECT 'daily_indicators', 'company_id', count(*), count(*) FILTER (WHERE company_id NOT IN (SELECT company_id FROM companies))
FROM daily_indicators WHERE company_id IS NOT NULL
UNION ALL
SELECT 'attendance_conversations', 'company_id', count(*), count(*) FILTER (WHERE company_id NOT IN (SELECT company_id FROM companies))
FROM attendance_conversations WHERE company_id IS NOT NULL
UNION ALL
SELECT 'contracts', 'company_id', count(*), count(*) FILTER (WHERE company_id NOT IN (SELECT company_id FROM companies))
FROM contracts WHERE company_id IS NOT NULL
UNION ALL
SELECT 'flow_runs', 'id_organization', count(*), count(*) FILTER (WHERE id_organization NOT IN (SELECT id_organization FROM flow_orgs))
FROM flow_runs WHERE id_organization IS NOT NULL
UNION ALL
SELECT 'flow_events', 'id_organization', count(*), count(*) FILTER (WHERE id_organization NOT IN (SELECT id_organization FROM flow_orgs))
FROM flow_events WHERE id_organization IS NOT NULL
UNION ALL
SELECT 'contracts', 'flow_contract_id', count(*), count(*) FILTER (WHERE flow_contract_id NOT IN (SELECT flow_contract_id FROM flow_contracts))
FROM contracts WHERE flow_contract_id IS NOT NULL
UNION ALL
SELECT 'flow_contracts', 'flow_pricing_plan_id', count(*), count(*) FILTER (WHERE flow_pricing_plan_id NOT IN (SELECT flow_pricing_plan_id FROM flow_plans))
FROM flow_contracts WHERE flow_pricing_plan_id IS NOT NULL
