-- First day with positive voice activity per company.
SELECT company_id, 'Voip' AS product, strftime(min(grouped_date), '%Y-%m-%d') AS activation_dt
FROM daily_indicators
WHERE count_voice > 0
GROUP BY company_id
