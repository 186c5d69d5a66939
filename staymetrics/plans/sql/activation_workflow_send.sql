-- First WhatsApp message sent by a workflow of any qualifying tenant, credited to its companies.
WITH tenants AS (
    SELECT id_organization, ids_external_partner AS ids
    FROM flow_orgs
    WHERE id_partner = 1 AND configuration IS NOT NULL AND configuration NOT LIKE '%ignore-alerts%'
      AND json_valid(ids_external_partner) AND json_type(ids_external_partner) = 'ARRAY'
),
credited AS (
    SELECT replace(CAST(unnest(json_extract(t.ids, '$[*]')) AS VARCHAR), '"', '') AS company_id, e.created_at
    FROM flow_events e
    JOIN tenants t ON t.id_organization = e.id_organization
    WHERE e.id_app_event = 5
)
SELECT company_id, 'Flow - Envio WA' AS product, strftime(min(created_at), '%Y-%m-%d') AS activation_dt
FROM credited
GROUP BY company_id
