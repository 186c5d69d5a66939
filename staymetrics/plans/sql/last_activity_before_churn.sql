-- Per churn request, the company's last active day before churn and the days in between.
WITH anchors AS (
    SELECT id AS contract_id, company_id, CAST(churned_at AS TIMESTAMP) AS churn_at
    FROM contracts WHERE churned_at IS NOT NULL
),
active_days AS (
    SELECT company_id, grouped_date
    FROM daily_indicators
    WHERE grouped_date IS NOT NULL
    GROUP BY company_id, grouped_date
    HAVING sum(coalesce(count_site, 0) + coalesce(count_whatsapp, 0) + coalesce(count_instagram, 0)
             + coalesce(count_facebook, 0) + coalesce(count_email, 0) + coalesce(count_voice, 0)
             + coalesce(count_booking, 0) + coalesce(count_expedia, 0) + coalesce(count_tiktok, 0)
             + coalesce(count_human, 0)) > 0
),
latest AS (
    SELECT a.contract_id, a.company_id, a.churn_at, max(d.grouped_date) AS last_active_date
    FROM anchors a
    LEFT JOIN active_days d ON d.company_id = a.company_id AND CAST(d.grouped_date AS TIMESTAMP) < a.churn_at
    GROUP BY a.contract_id, a.company_id, a.churn_at
)
SELECT contract_id, company_id, churn_at, last_active_date,
       CAST(date_diff('day', last_active_date, CAST(churn_at AS DATE)) AS INTEGER) AS days_silent
FROM latest
