-- Each company's first listed contract and that contract's country.
WITH s AS (SELECT company_id, CASE WHEN json_valid(company_contracts) THEN company_contracts END AS doc FROM companies),
f AS (
    SELECT company_id,
        coalesce(
            CASE WHEN json_type(doc, '$[0].contractId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$[0].contractId') END,
            CASE WHEN json_type(doc, '$."0".contractId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$."0".contractId') END
        ) AS contract_id
    FROM s
)
SELECT f.company_id, f.contract_id, k.business_name, k.company_name, k.cnpj AS tax_id, k.country_id,
       n.country_name, n.initials AS country_initials
FROM f
LEFT JOIN contracts k ON k.id = TRY_CAST(f.contract_id AS BIGINT)
LEFT JOIN countries n ON n.id = k.country_id
