-- Daily operating figures per store.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
)
SELECT restaurant.id AS partner_id, registered_date, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(CASE WHEN confirmed_order = 1 THEN 1 END) AS BIGINT) AS confirmed_orders,
  count(CASE WHEN confirmed_order = 1 THEN 1 END) / count(*) AS confirmation_rate,
  CAST(count(DISTINCT "user".id) AS BIGINT) AS buyers,
  CAST(sum(CASE WHEN confirmed_order = 1 THEN total_amount END) AS DECIMAL(28,2)) AS confirmed_value,
  avg(CASE WHEN confirmed_order = 1 THEN qty_total_products END) AS avg_items
FROM cur GROUP BY 1, 2
