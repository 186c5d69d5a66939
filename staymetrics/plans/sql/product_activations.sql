-- Six product activations enriched with each company's first listed contract and its country.
WITH settings AS (
    SELECT company_id, CASE WHEN json_valid(company_contracts) THEN company_contracts END AS doc FROM companies
),
first_contract AS (
    SELECT
        company_id,
        coalesce(
            CASE WHEN json_type(doc, '$[0].contractId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$[0].contractId') END,
            CASE WHEN json_type(doc, '$."0".contractId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$."0".contractId') END
        ) AS contract_id
    FROM settings
),
tenants AS (
    SELECT id_organization, ids_external_partner AS ids
    FROM flow_orgs
    WHERE id_partner = 1 AND configuration IS NOT NULL AND configuration NOT LIKE '%ignore-alerts%'
      AND json_valid(ids_external_partner) AND json_type(ids_external_partner) = 'ARRAY'
),
wallet_docs AS (
    SELECT created_at, CASE WHEN json_valid(account_external_ids) THEN account_external_ids END AS doc
    FROM wallets
    WHERE id_wallet_type = 2 AND status = 'active'
),
activations AS (
    SELECT company_id, 'bot' AS product, strftime(min(attendance_created_at), '%Y-%m-%d') AS activation_dt
    FROM attendance_conversations WHERE channel = 'chat_web'
    GROUP BY company_id HAVING count(DISTINCT attendance_id) > 1
    UNION ALL
    SELECT company_id, 'WhatsApp', strftime(min(attendance_created_at), '%Y-%m-%d')
    FROM attendance_conversations WHERE channel = 'whatsapp' GROUP BY company_id
    UNION ALL
    SELECT company_id, 'Voip', strftime(min(grouped_date), '%Y-%m-%d')
    FROM daily_indicators WHERE count_voice > 0 GROUP BY company_id
    UNION ALL
    SELECT company_id, 'Flow', strftime(min(created_at), '%Y-%m-%d') FROM (
        SELECT replace(CAST(unnest(json_extract(t.ids, '$[*]')) AS VARCHAR), '"', '') AS company_id, r.created_at
        FROM flow_runs r JOIN tenants t ON t.id_organization = r.id_organization
        WHERE r.status = 'finished'
    ) GROUP BY company_id
    UNION ALL
    SELECT company_id, 'Flow - Envio WA', strftime(min(created_at), '%Y-%m-%d') FROM (
        SELECT replace(CAST(unnest(json_extract(t.ids, '$[*]')) AS VARCHAR), '"', '') AS company_id, e.created_at
        FROM flow_events e JOIN tenants t ON t.id_organization = e.id_organization
        WHERE e.id_app_event = 5
    ) GROUP BY company_id
    UNION ALL
    SELECT company_id, 'WhatsApp Credits', strftime(min(created_at), '%Y-%m-%d') FROM (
        SELECT
            coalesce(
                CASE WHEN json_type(doc, '$[0]') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$[0]') END,
                CASE WHEN json_type(doc, '$."0"') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$."0"') END
            ) AS company_id,
            created_at
        FROM wallet_docs
    ) GROUP BY company_id
)
SELECT
    a.company_id, a.product, a.activation_dt,
    fc.contract_id,
    k.business_name, k.company_name, k.cnpj AS tax_id,
    n.country_name, n.initials AS country_initials
FROM activations a
LEFT JOIN first_contract fc ON fc.company_id = a.company_id
LEFT JOIN contracts k ON k.id = TRY_CAST(fc.contract_id AS BIGINT)
LEFT JOIN countries n ON n.id = k.country_id
