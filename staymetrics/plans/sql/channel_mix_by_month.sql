-- Per month, total messages on each channel across companies and the active companies.
SELECT CAST(date_trunc('month', grouped_date) AS DATE) AS month,
    CAST(count(DISTINCT company_id) AS BIGINT) AS n_companies,
    CAST(sum(count_site) AS BIGINT) AS total_site, CAST(sum(count_whatsapp) AS BIGINT) AS total_whatsapp,
    CAST(sum(count_instagram) AS BIGINT) AS total_instagram, CAST(sum(count_facebook) AS BIGINT) AS total_facebook,
    CAST(sum(count_email) AS BIGINT) AS total_email, CAST(sum(count_voice) AS BIGINT) AS total_voice,
    CAST(sum(count_booking) AS BIGINT) AS total_booking, CAST(sum(count_expedia) AS BIGINT) AS total_expedia,
    CAST(sum(count_tiktok) AS BIGINT) AS total_tiktok, CAST(sum(count_human) AS BIGINT) AS total_human
FROM daily_indicators
WHERE grouped_date IS NOT NULL
GROUP BY 1
