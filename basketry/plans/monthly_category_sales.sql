-- Lines, units and orders per month and top-level category of confirmed grocery orders.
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
),
cats AS (
  SELECT DISTINCT remote_product_id, master_category_names.level_one AS level_one
  FROM vendor_products WHERE master_category_names.level_one IS NOT NULL
)
SELECT CAST(date_trunc('month', l.registered_date) AS DATE) AS month, c.level_one, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(l.quantity) AS BIGINT) AS units, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders
FROM lines l LEFT JOIN cats c ON c.remote_product_id = l.product_id
WHERE l.business_type_id IN (2, 3, 4, 5, 6, 8, 12)
GROUP BY 1, 2
