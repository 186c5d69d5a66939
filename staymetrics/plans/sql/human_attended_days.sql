-- Per company and month, days with rows, human-attended days and human messages.
WITH per_day AS (
    SELECT company_id, grouped_date, sum(count_human) AS day_human
    FROM daily_indicators WHERE grouped_date IS NOT NULL
    GROUP BY company_id, grouped_date
)
SELECT company_id, CAST(date_trunc('month', grouped_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_days,
       CAST(count(*) FILTER (WHERE day_human > 0) AS BIGINT) AS human_days,
       CAST(sum(day_human) AS BIGINT) AS human_messages
FROM per_day
GROUP BY 1, 2
