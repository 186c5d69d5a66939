-- Per company, lifetime bookings and BRL revenue split between human agents and the bot.
WITH r AS (
    SELECT company_id, user_id,
        CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN CAST(total_price_brl AS DOUBLE) END AS price
    FROM reservations
),
g AS (
    SELECT company_id,
        count(*) FILTER (WHERE user_id IS NOT NULL) AS n_human,
        count(*) FILTER (WHERE user_id IS NULL) AS n_bot,
        sum(price) FILTER (WHERE user_id IS NOT NULL) AS human_revenue,
        sum(price) FILTER (WHERE user_id IS NULL) AS bot_revenue
    FROM r GROUP BY company_id
)
SELECT company_id, CAST(n_human AS BIGINT) AS n_human, CAST(n_bot AS BIGINT) AS n_bot,
    round_even(human_revenue * 100, 0) / 100 AS human_revenue,
    round_even(bot_revenue * 100, 0) / 100 AS bot_revenue,
    round_even(CASE WHEN coalesce(human_revenue, 0) + coalesce(bot_revenue, 0) <> 0
         THEN coalesce(bot_revenue, 0) / (coalesce(human_revenue, 0) + coalesce(bot_revenue, 0)) END * 10000, 0) / 10000 AS bot_share
FROM g
