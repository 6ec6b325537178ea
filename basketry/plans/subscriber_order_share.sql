-- Share of confirmed orders by users subscribed on the order date.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
),
o AS (
  SELECT c.order_id, c.country.country_code AS country_code, CAST(date_trunc('month', c.registered_date) AS DATE) AS month,
    EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = c."user".id AND s.start_date <= c.registered_date
            AND (s.inactive_date IS NULL OR s.inactive_date > c.registered_date)) AS sub
  FROM cur c WHERE c.confirmed_order = 1
)
SELECT country_code, month, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(CASE WHEN sub THEN 1 END) AS BIGINT) AS subscriber_orders,
  count(CASE WHEN sub THEN 1 END) / count(*) AS subscriber_share
FROM o GROUP BY 1, 2
