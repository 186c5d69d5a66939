-- One row per element of each tenant's company-id list, with its position.
WITH t AS (
    SELECT id_organization, status, id_partner, configuration,
           json_extract_string(ids_external_partner, '$[*]') AS ids
    FROM flow_orgs
    WHERE json_valid(ids_external_partner) AND json_type(ids_external_partner) = 'ARRAY'
)
SELECT id_organization, CAST(pos - 1 AS INTEGER) AS position, ids[pos] AS company_id, status, id_partner, configuration
FROM t, range(1, len(ids) + 1) r(pos)
