-- First active WhatsApp-credit wallet per company, credited to the account's first external id.
WITH w AS (
    SELECT created_at, CASE WHEN json_valid(account_external_ids) THEN account_external_ids END AS doc
    FROM wallets
    WHERE id_wallet_type = 2 AND status = 'active'
)
SELECT
    coalesce(
        CASE WHEN json_type(doc, '$[0]') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$[0]') END,
        CASE WHEN json_type(doc, '$."0"') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$."0"') END
    ) AS company_id,
    'WhatsApp Credits' AS product,
    strftime(min(created_at), '%Y-%m-%d') AS activation_dt
FROM w
GROUP BY 1
