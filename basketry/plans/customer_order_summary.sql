-- One profile row per buyer.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
)
SELECT "user".id AS user_id, min(registered_date) AS first_order_date, max(registered_date) AS last_order_date,
  CAST(count(*) AS BIGINT) AS orders,
  CAST(count(CASE WHEN confirmed_order = 1 THEN 1 END) AS BIGINT) AS confirmed_orders,
  CAST(count(CASE WHEN confirmed_order = 1 AND business_type_id = 1 THEN 1 END) AS BIGINT) AS food_orders,
  CAST(count(CASE WHEN confirmed_order = 1 AND business_type_id IN (2, 3, 4, 5, 6, 8, 12) THEN 1 END) AS BIGINT) AS grocery_orders,
  CAST(count(DISTINCT restaurant.id) AS BIGINT) AS stores,
  CAST(sum(CASE WHEN confirmed_order = 1 THEN total_amount END) AS DECIMAL(28,2)) AS confirmed_spend
FROM cur WHERE "user".id IS NOT NULL GROUP BY 1
