-- Each user's first acquisition order of July 2025 with its store's vendor type.
WITH acq_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY registered_date_partition, order_id) AS rk
    FROM customer_orders
    WHERE acq = TRUE AND registered_date_partition BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  ) WHERE rk = 1
),
pv AS (
  SELECT DISTINCT partner_id, business_type.business_type_description, partner_name, franchise.franchise_name,
    CASE WHEN business_type.business_type_description = 'Restaurant' THEN 'FOOD'
         WHEN business_type.business_type_description IN ('Courier', 'Courier Business') THEN 'Courier'
         WHEN coalesce(regexp_matches(lower(partner_name), 'ownmart|omt'), false) THEN 'DMart'
         WHEN is_aaa THEN 'AAA' ELSE 'Local Store' END AS vendor_type
  FROM partners
)
SELECT a.user_id, a.cust_id, a.registered_date_partition AS first_order_date, a.order_id AS first_order_id,
  a.qc_trial, a.acq, a.business, pv.vendor_type
FROM acq_first a LEFT JOIN pv ON a.partner_id = pv.partner_id
