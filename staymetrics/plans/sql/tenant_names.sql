-- Each tenant's display name with the pt-br, en-us, es-es, text fallback.
WITH t AS (SELECT id_organization, status, CASE WHEN json_valid(name_i18n) THEN name_i18n END AS names FROM flow_orgs)
SELECT
    id_organization,
    status,
    coalesce(
        CASE WHEN json_type(names, '$."pt-br"') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(names, '$."pt-br"') END,
        CASE WHEN json_type(names, '$."en-us"') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(names, '$."en-us"') END,
        CASE WHEN json_type(names, '$."es-es"') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(names, '$."es-es"') END,
        CASE WHEN json_type(names, '$."text"') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(names, '$."text"') END
    ) AS name
FROM t
