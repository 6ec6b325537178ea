-- Mean star rating, count and histogram per product, country, catalog name, store name and vendor type.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
),
lines AS (
  SELECT order_id, registered_date, partner_id, country_code, currency_id,
         d.product.product_id AS product_id, d.subtotal AS subtotal
  FROM (
    SELECT order_id, registered_date, restaurant.id AS partner_id, country.country_code AS country_code,
           restaurant.country.currency.id AS currency_id, unnest(details) AS d
    FROM cur WHERE registered_date >= DATE '2025-07-07'
  ) WHERE d.subtotal > 0
),
answers AS (
  SELECT order_id AS s_order, id AS s_id, TRY_CAST(option_id AS DECIMAL(18,9)) AS rating
  FROM survey_answers
  WHERE question_category = 'stars-ultra_fresh' AND option_selected = TRUE
),
rated AS (
  SELECT DISTINCT
    a.s_id, l.partner_id, p.partner_name, vp.product_name,
    CASE WHEN p.is_darkstore THEN 'DMart' WHEN p.is_aaa THEN 'AAA' ELSE 'Local Store' END AS vendor_type,
    p.shopper_type, l.country_code, l.order_id, l.product_id, l.subtotal, l.currency_id,
    date_trunc('month', l.registered_date) AS registered_month, a.rating
  FROM lines l
  JOIN answers a ON CAST(l.order_id AS VARCHAR) = a.s_order AND CAST(l.product_id AS VARCHAR) = a.s_id
  LEFT JOIN partners p ON l.partner_id = p.partner_id
  LEFT JOIN vendor_products vp ON l.product_id = vp.remote_product_id
)
SELECT product_id, country_code, product_name, partner_name, vendor_type,
  CAST(((20 * CAST(sum(rating) * 1000000000 AS HUGEINT) + count(rating) * 1000000000)
        // (2 * count(rating) * 1000000000)) AS DECIMAL(18,0)) / 10 AS rating,
  CAST(count(*) AS BIGINT) AS total_ratings,
  CAST(sum(CASE WHEN rating = 1 THEN 1 END) AS BIGINT) AS qty_ratings_1_star,
  CAST(sum(CASE WHEN rating = 2 THEN 1 END) AS BIGINT) AS qty_ratings_2_star,
  CAST(sum(CASE WHEN rating = 3 THEN 1 END) AS BIGINT) AS qty_ratings_3_star,
  CAST(sum(CASE WHEN rating = 4 THEN 1 END) AS BIGINT) AS qty_ratings_4_star,
  CAST(sum(CASE WHEN rating = 5 THEN 1 END) AS BIGINT) AS qty_ratings_5_star
FROM rated
GROUP BY product_id, country_code, product_name, partner_name, vendor_type
