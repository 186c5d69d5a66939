-- Enabled companies with no booking and no channel counter row.
WITH s AS (SELECT company_id, created_at, CASE WHEN json_valid(json) THEN json END AS doc FROM companies),
e AS (
    SELECT company_id, created_at,
        CASE WHEN json_type(doc, '$.disabled') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.disabled') END AS disabled
    FROM s
)
SELECT company_id, created_at
FROM e
WHERE (disabled IS NULL OR disabled = 'false')
  AND company_id NOT IN (SELECT company_id FROM reservations)
  AND company_id NOT IN (SELECT company_id FROM daily_indicators)
