-- The ten best-selling SKUs per country and chain.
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
skus AS (SELECT DISTINCT remote_product_id, country_code, chain_name, sku FROM vendor_products WHERE sku IS NOT NULL),
u AS (
  SELECT s.country_code, s.chain_name, s.sku, CAST(sum(l.quantity) AS BIGINT) AS units
  FROM lines l JOIN skus s ON s.remote_product_id = l.product_id GROUP BY 1, 2, 3
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country_code, chain_name ORDER BY units DESC NULLS LAST, sku) AS INTEGER) AS rank FROM u
)
SELECT country_code, chain_name, rank, sku, units FROM r WHERE rank <= 10
