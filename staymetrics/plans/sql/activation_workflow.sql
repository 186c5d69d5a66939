-- First finished workflow run of any qualifying tenant, credited to every company it lists.
WITH tenants AS (
    SELECT id_organization, ids_external_partner AS ids
    FROM flow_orgs
    WHERE id_partner = 1 AND configuration IS NOT NULL AND configuration NOT LIKE '%ignore-alerts%'
      AND json_valid(ids_external_partner) AND json_type(ids_external_partner) = 'ARRAY'
),
credited AS (
    SELECT replace(CAST(unnest(json_extract(t.ids, '$[*]')) AS VARCHAR), '"', '') AS company_id, r.created_at
    FROM flow_runs r
    JOIN tenants t ON t.id_organization = r.id_organization
    WHERE r.status = 'finished'
)
SELECT company_id, 'Flow' AS product, strftime(min(created_at), '%Y-%m-%d') AS activation_dt
FROM credited
GROUP BY company_id
