-- Per company and day, running totals of web chat, WhatsApp and voice counters.
SELECT DISTINCT
    company_id,
    grouped_date,
    CAST(sum(count_site) OVER w AS BIGINT) AS running_site,
    CAST(sum(count_whatsapp) OVER w AS BIGINT) AS running_whatsapp,
    CAST(sum(count_voice) OVER w AS BIGINT) AS running_voice
FROM daily_indicators
WINDOW w AS (PARTITION BY company_id ORDER BY grouped_date ASC NULLS LAST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
