-- Tenants whose company-id list is not a JSON array of scalars.
SELECT id_organization, raw_value, problem FROM (
    SELECT id_organization, ids_external_partner AS raw_value,
        CASE
            WHEN NOT json_valid(ids_external_partner) THEN 'malformed'
            WHEN json_type(ids_external_partner) <> 'ARRAY' THEN 'not_array'
            WHEN list_bool_or(list_transform(json_extract(ids_external_partner, '$[*]'), lambda e: json_type(e) IN ('OBJECT', 'ARRAY'))) THEN 'nested'
        END AS problem
    FROM flow_orgs WHERE ids_external_partner IS NOT NULL
) WHERE problem IS NOT NULL
