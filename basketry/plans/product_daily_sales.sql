-- Units, orders and revenue per store, product and day of confirmed orders.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
),
lines AS (
  SELECT order_id, partner_id, registered_date, business_type_id, d.product.product_id AS product_id,
    d.quantity AS quantity, d.subtotal AS subtotal, d.total AS total
  FROM (
    SELECT order_id, restaurant.id AS partner_id, registered_date, business_type_id, unnest(details) AS d
    FROM cur WHERE confirmed_order = 1
  )
)
SELECT partner_id, product_id, registered_date, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(total) AS DECIMAL(28,2)) AS revenue,
  CAST(count(CASE WHEN subtotal = 0 THEN 1 END) AS BIGINT) AS zero_subtotal_lines
FROM lines WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
