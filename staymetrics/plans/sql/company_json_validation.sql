-- Companies whose settings or contract-list text is not well-formed JSON.
SELECT company_id, 'json' AS column_name, CAST(length(json) AS INTEGER) AS raw_length
FROM companies WHERE json IS NOT NULL AND NOT json_valid(json)
UNION ALL
SELECT company_id, 'company_contracts', CAST(length(company_contracts) AS INTEGER)
FROM companies WHERE company_contracts IS NOT NULL AND NOT json_valid(company_contracts)
