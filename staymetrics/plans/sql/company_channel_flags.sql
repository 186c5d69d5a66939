-- Per company, lifetime counter totals with a never-null active flag for each.
WITH t AS (
    SELECT company_id, min(grouped_date) AS first_date, max(grouped_date) AS last_date,
        CAST(sum(count_site) AS BIGINT) AS total_site, CAST(sum(count_whatsapp) AS BIGINT) AS total_whatsapp,
        CAST(sum(count_instagram) AS BIGINT) AS total_instagram, CAST(sum(count_facebook) AS BIGINT) AS total_facebook,
        CAST(sum(count_email) AS BIGINT) AS total_email, CAST(sum(count_voice) AS BIGINT) AS total_voice,
        CAST(sum(count_booking) AS BIGINT) AS total_booking, CAST(sum(count_expedia) AS BIGINT) AS total_expedia,
        CAST(sum(count_tiktok) AS BIGINT) AS total_tiktok, CAST(sum(count_human) AS BIGINT) AS total_human
    FROM daily_indicators GROUP BY company_id
)
SELECT *,
    coalesce(total_site > 0, false) AS active_site, coalesce(total_whatsapp > 0, false) AS active_whatsapp,
    coalesce(total_instagram > 0, false) AS active_instagram, coalesce(total_facebook > 0, false) AS active_facebook,
    coalesce(total_email > 0, false) AS active_email, coalesce(total_voice > 0, false) AS active_voice,
    coalesce(total_booking > 0, false) AS active_booking, coalesce(total_expedia > 0, false) AS active_expedia,
    coalesce(total_tiktok > 0, false) AS active_tiktok, coalesce(total_human > 0, false) AS active_human
FROM t
