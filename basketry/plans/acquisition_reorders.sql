-- Later orders of acquired users within 60 days, with EUR amounts.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
),
rates AS (
  SELECT c.country_code AS rate_country, f.currency_exchange_date AS rate_date, f.rate_eu
  FROM countries c JOIN fx_rates f ON c.currency_id = f.currency_id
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
reo AS (
  SELECT o."user".id AS user_id, o.order_id, o.registered_date,
    CAST(date_diff('day', f.first_order_date, o.registered_date) AS INTEGER) AS days_from_first_order,
    o.business_type.business_type_name AS business_type_name,
    coalesce(o.business_type.business_type_name = 'Restaurant', false) AS food_flag,
    coalesce(o.business_type.business_type_name = 'Market', false) AS market_flag,
    CASE WHEN r.rate_eu <> 0 THEN CAST(o.total_amount AS DOUBLE) / CAST(r.rate_eu AS DOUBLE) END AS total_amount_eur,
    CASE WHEN r.rate_eu <> 0 THEN CAST(o.discount_amount AS DOUBLE) / CAST(r.rate_eu AS DOUBLE) END AS discount_amount_eur,
    CASE WHEN r.rate_eu <> 0 THEN CAST(o.amount_no_discount AS DOUBLE) / CAST(r.rate_eu AS DOUBLE) END AS amount_no_discount_eur
  FROM cur o
  JOIN firsts f ON o."user".id = f.user_id AND o.order_id <> f.first_order_id
    AND date_diff('day', f.first_order_date, o.registered_date) <= 60
  LEFT JOIN rates r ON o.country.country_code = r.rate_country AND CAST(date_trunc('month', o.registered_date) AS DATE) = r.rate_date
  WHERE o.registered_date >= DATE '2025-07-01'
)
SELECT * FROM reo
