-- BRL revenue and companies per country of each company's first listed contract.
WITH s AS (SELECT company_id, CASE WHEN json_valid(company_contracts) THEN company_contracts END AS doc FROM companies),
f AS (
    SELECT company_id,
        coalesce(
            CASE WHEN json_type(doc, '$[0].contractId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$[0].contractId') END,
            CASE WHEN json_type(doc, '$."0".contractId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$."0".contractId') END
        ) AS contract_id
    FROM s
),
c AS (
    SELECT f.company_id, n.country_name
    FROM f
    LEFT JOIN contracts k ON k.id = TRY_CAST(f.contract_id AS BIGINT)
    LEFT JOIN countries n ON n.id = k.country_id
)
SELECT c.country_name,
    CAST(count(DISTINCT r.company_id) AS BIGINT) AS n_companies,
    CAST(count(*) AS BIGINT) AS n_reservations,
    round_even(sum(CASE WHEN regexp_full_match(r.total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                        THEN CAST(r.total_price_brl AS DOUBLE) END) * 100, 0) / 100 AS revenue_brl
FROM reservations r
JOIN c ON c.company_id = r.company_id
GROUP BY c.country_name
