-- Product pairs found together in at least 20 confirmed retail baskets, with confidence and lift.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
),
items AS (
  SELECT DISTINCT order_id, d.product.product_id AS product_id
  FROM (SELECT order_id, unnest(details) AS d FROM cur
        WHERE confirmed_order = 1 AND business_type_id IN (2, 3, 4, 5, 6, 8, 12))
  WHERE d.product.product_id IS NOT NULL
),
n AS (
  SELECT count(*) AS baskets FROM cur WHERE confirmed_order = 1 AND business_type_id IN (2, 3, 4, 5, 6, 8, 12)
),
singles AS (SELECT product_id, count(*) AS with_p FROM items GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS support
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT p.product_a, p.product_b, CAST(p.support AS BIGINT) AS support,
  p.support / sa.with_p AS confidence_ab, p.support / sb.with_p AS confidence_ba,
  p.support * n.baskets / (sa.with_p * sb.with_p) AS lift
FROM pairs p JOIN singles sa ON sa.product_id = p.product_a JOIN singles sb ON sb.product_id = p.product_b, n
