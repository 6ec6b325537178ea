-- Acquired users per first vendor type and band of days to the next order.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
),
acq_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY registered_date_partition, order_id) AS rk
    FROM customer_orders
    WHERE acq = TRUE AND registered_date_partition BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  ) WHERE rk = 1
),
pv AS (
  SELECT DISTINCT partner_id,
    CASE WHEN business_type.business_type_description = 'Restaurant' THEN 'FOOD'
         WHEN business_type.business_type_description IN ('Courier', 'Courier Business') THEN 'Courier'
         WHEN coalesce(regexp_matches(lower(partner_name), 'ownmart|omt'), false) THEN 'DMart'
         WHEN is_aaa THEN 'AAA' ELSE 'Local Store' END AS vendor_type
  FROM partners
),
acq AS (
  SELECT DISTINCT a.user_id, a.cust_id, a.registered_date_partition AS first_order_date, a.order_id AS first_order_id,
    a.qc_trial, a.acq, a.business, pv.vendor_type
  FROM acq_first a LEFT JOIN pv ON a.partner_id = pv.partner_id
),
firsts AS (SELECT DISTINCT user_id, first_order_id, first_order_date FROM acq),
nxt AS (
  SELECT f.user_id, f.first_order_id, f.first_order_date, min(o.registered_date) AS next_date
  FROM firsts f JOIN cur o ON o."user".id = f.user_id AND o.order_id <> f.first_order_id
    AND o.registered_date >= f.first_order_date
  GROUP BY f.user_id, f.first_order_id, f.first_order_date
),
banded AS (
  SELECT a.user_id, a.vendor_type, date_diff('day', a.first_order_date, n.next_date) AS days
  FROM acq a LEFT JOIN nxt n
    ON a.user_id = n.user_id AND a.first_order_id = n.first_order_id AND a.first_order_date = n.first_order_date
)
SELECT vendor_type,
  CASE WHEN days IS NULL THEN 'none' WHEN days <= 7 THEN '0-7' WHEN days <= 14 THEN '8-14'
       WHEN days <= 30 THEN '15-30' WHEN days <= 60 THEN '31-60' ELSE '61+' END AS band,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM banded GROUP BY 1, 2
