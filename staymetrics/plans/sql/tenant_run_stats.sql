-- Per tenant and run status, run counts with first and last run times.
SELECT r.id_organization, r.status, CAST(count(*) AS BIGINT) AS n_runs,
       min(r.created_at) AS first_run_at, max(r.created_at) AS last_run_at,
       r.id_organization IN (SELECT id_organization FROM flow_orgs) AS known_tenant
FROM flow_runs r
GROUP BY r.id_organization, r.status
