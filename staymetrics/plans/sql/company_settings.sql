-- Each company's settings: raw disabled value, enabled state, phone numbers, locale.
WITH s AS (SELECT company_id, json, CASE WHEN json_valid(json) THEN json END AS doc FROM companies),
v AS (
    SELECT
        company_id,
        json IS NOT NULL AS has_settings,
        CASE WHEN json_type(doc, '$.disabled') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.disabled') END AS disabled_raw,
        CASE WHEN json_type(doc, '$.whatsAppNumberGupshup') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.whatsAppNumberGupshup') END AS whatsapp_number,
        CASE WHEN json_type(doc, '$.code7PhoneNumber') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.code7PhoneNumber') END AS voip_number,
        CASE WHEN json_type(doc, '$.locale') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.locale') END AS locale
    FROM s
)
SELECT company_id, disabled_raw, (disabled_raw IS NULL OR disabled_raw = 'false') AS enabled,
       whatsapp_number, voip_number, locale, has_settings
FROM v
