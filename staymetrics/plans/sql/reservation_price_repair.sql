WITH read AS (
    SELECT id, currency, date_trunc('month', reservation_date) AS month,
        CASE WHEN regexp_full_match(total_price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(total_price AS DOUBLE)
             WHEN regexp_full_match(total_price, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+')
             THEN TRY_CAST(replace(replace(total_price, '.', ''), ',', '.') AS DOUBLE) END AS own,
        CASE WHEN regexp_full_match(total_price_brl, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(total_price_brl AS DOUBLE)
             WHEN regexp_full_match(total_price_brl, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+')
             THEN TRY_CAST(replace(replace(total_price_brl, '.', ''), ',', '.') AS DOUBLE) END AS stored
    FROM (SELECT DISTINCT ON (id) * FROM reservations)
),
rates AS (
    SELECT currency, month, median(stored / own) AS rate
    FROM read WHERE own <> 0 AND stored IS NOT NULL AND currency <> 'BRL'
    GROUP BY currency, month
)
SELECT r.id,
    CASE WHEN stored IS NOT NULL THEN stored WHEN r.currency = 'BRL' THEN own ELSE own * rate END AS price_brl,
    CASE WHEN stored IS NOT NULL THEN 'stored'
         WHEN own IS NOT NULL AND (r.currency = 'BRL' OR rate IS NOT NULL) THEN 'converted' ELSE 'missing' END AS source
FROM read r LEFT JOIN rates x ON r.currency = x.currency AND r.month = x.month
