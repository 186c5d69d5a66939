-- Each churn request paired with the company's counter rows in the 90 days before it.
WITH anchors AS (
    SELECT id AS contract_id, company_id, CAST(churned_at AS TIMESTAMP) AS churn_at
    FROM contracts WHERE churned_at IS NOT NULL
)
SELECT a.contract_id, a.company_id, a.churn_at, d.grouped_date, d.count_site, d.count_whatsapp, d.count_human
FROM anchors a
JOIN daily_indicators d ON d.company_id = a.company_id
WHERE CAST(d.grouped_date AS TIMESTAMP) >= a.churn_at - INTERVAL 90 DAY
  AND CAST(d.grouped_date AS TIMESTAMP) < a.churn_at
