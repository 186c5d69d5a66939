-- BRL revenue of companies in the 90 dates before and after they first used each product.
WITH tenants AS (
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
),
counted AS (
    SELECT company_id, product, CAST(activation_dt AS DATE) AS d FROM activations
    WHERE company_id IS NOT NULL AND CAST(activation_dt AS DATE) BETWEEN DATE '2023-04-01' AND DATE '2024-10-03'
),
prices AS (
    SELECT company_id, CAST(reservation_date AS DATE) AS day, CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(total_price_brl AS DOUBLE) END AS price FROM reservations
),
changes AS (
    SELECT
        product, c.company_id,
        coalesce(sum(price) FILTER (WHERE day >= d - 90 AND day < d), 0) AS before,
        coalesce(sum(price) FILTER (WHERE day >= d AND day < d + 90), 0) AS after
    FROM counted c LEFT JOIN prices p ON p.company_id = c.company_id
    GROUP BY ALL
)
SELECT
    product,
    count(*) AS n_companies,
    round_even(sum(before) * 100, 0) / 100 AS revenue_before,
    round_even(sum(after) * 100, 0) / 100 AS revenue_after,
    count(*) FILTER (WHERE round_even(after * 100, 0) > round_even(before * 100, 0)) AS n_increased
FROM changes
GROUP BY product
