-- Enabled companies with phone numbers and the localized name of each active tenant listing them.
WITH settings AS (
    SELECT company_id, CASE WHEN json_valid(json) THEN json END AS doc
    FROM companies
),
enabled AS (
    SELECT
        company_id,
        CASE WHEN json_type(doc, '$.disabled') NOT IN ('OBJECT', 'ARRAY', 'NULL')
             THEN json_extract_string(doc, '$.disabled') END AS disabled,
        CASE WHEN json_type(doc, '$.whatsAppNumberGupshup') NOT IN ('OBJECT', 'ARRAY', 'NULL')
             THEN json_extract_string(doc, '$.whatsAppNumberGupshup') END AS whatsapp_number,
        CASE WHEN json_type(doc, '$.code7PhoneNumber') NOT IN ('OBJECT', 'ARRAY', 'NULL')
             THEN json_extract_string(doc, '$.code7PhoneNumber') END AS voip_number
    FROM settings
),
tenants AS (
    SELECT
        CASE WHEN json_valid(ids_external_partner) AND json_type(ids_external_partner) = 'ARRAY'
             THEN ids_external_partner END AS ids,
        CASE WHEN json_valid(name_i18n) THEN name_i18n END AS names
    FROM flow_orgs
    WHERE status = 'active'
),
tenant_names AS (
    SELECT
        ids,
        coalesce(
            CASE WHEN json_type(names, '$."pt-br"') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(names, '$."pt-br"') END,
            CASE WHEN json_type(names, '$."en-us"') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(names, '$."en-us"') END,
            CASE WHEN json_type(names, '$."es-es"') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(names, '$."es-es"') END,
            CASE WHEN json_type(names, '$."text"') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(names, '$."text"') END
        ) AS flow_name
    FROM tenants
    WHERE ids IS NOT NULL
),
links AS (
    SELECT unnest(json_extract_string(ids, '$[*]')) AS company_id, flow_name FROM tenant_names
)
SELECT e.company_id, e.whatsapp_number, e.voip_number, l.flow_name
FROM enabled e
LEFT JOIN links l ON l.company_id = e.company_id
WHERE e.disabled IS NULL OR e.disabled = 'false'
