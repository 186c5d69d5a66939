-- How many companies adopted each number of products, and how many of those use voice.
WITH tenants AS (
    SELECT id_organization, ids_external_partner AS ids
    FROM flow_orgs
    WHERE id_partner = 1 AND configuration IS NOT NULL AND configuration NOT LIKE '%ignore-alerts%'
      AND json_valid(ids_external_partner) AND json_type(ids_external_partner) = 'ARRAY'
),
wallet_docs AS (
    SELECT CASE WHEN json_valid(account_external_ids) THEN account_external_ids END AS doc
    FROM wallets WHERE id_wallet_type = 2 AND status = 'active'
),
activations AS (
    SELECT company_id, 'bot' AS product FROM attendance_conversations WHERE channel = 'chat_web'
    GROUP BY company_id HAVING count(DISTINCT attendance_id) > 1
    UNION ALL
    SELECT DISTINCT company_id, 'WhatsApp' FROM attendance_conversations WHERE channel = 'whatsapp'
    UNION ALL
    SELECT DISTINCT company_id, 'Voip' FROM daily_indicators WHERE count_voice > 0
    UNION ALL
    SELECT DISTINCT replace(CAST(unnest(json_extract(t.ids, '$[*]')) AS VARCHAR), '"', ''), 'Flow'
    FROM flow_runs r JOIN tenants t ON t.id_organization = r.id_organization WHERE r.status = 'finished'
    UNION ALL
    SELECT DISTINCT replace(CAST(unnest(json_extract(t.ids, '$[*]')) AS VARCHAR), '"', ''), 'Flow - Envio WA'
    FROM flow_events e JOIN tenants t ON t.id_organization = e.id_organization WHERE e.id_app_event = 5
    UNION ALL
    SELECT DISTINCT coalesce(
            CASE WHEN json_type(doc, '$[0]') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$[0]') END,
            CASE WHEN json_type(doc, '$."0"') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$."0"') END
        ), 'WhatsApp Credits'
    FROM wallet_docs
),
per_company AS (
    SELECT company_id, count(DISTINCT product) AS n_products, bool_or(product = 'Voip') AS voice
    FROM activations WHERE company_id IS NOT NULL GROUP BY company_id
)
SELECT CAST(n_products AS INTEGER) AS n_products, CAST(count(*) AS BIGINT) AS n_companies,
    CAST(count(*) FILTER (WHERE voice) AS BIGINT) AS companies_with_voice
FROM per_company GROUP BY n_products
