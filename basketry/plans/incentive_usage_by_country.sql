-- Incentive rows, orders and amounts per country, month, type and subtype.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
)
SELECT c.country.country_code AS country_code, CAST(date_trunc('month', c.registered_date) AS DATE) AS month,
  i.discount_type, i.discount_subtype, CAST(count(*) AS BIGINT) AS incentive_rows,
  CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders, CAST(sum(i.amount) AS DECIMAL(28,2)) AS amount
FROM (SELECT DISTINCT * FROM incentives) i JOIN cur c ON c.order_id = i.order_id
GROUP BY 1, 2, 3, 4
