-- Per tenant and month, runs, finished and failed runs, and the finished share.
SELECT id_organization, CAST(date_trunc('month', created_at) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS n_runs,
    CAST(count(*) FILTER (WHERE status = 'finished') AS BIGINT) AS n_finished,
    CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS n_failed,
    round_even(count(*) FILTER (WHERE status = 'finished') / count(*) * 10000, 0) / 10000 AS success_rate
FROM flow_runs
GROUP BY 1, 2
