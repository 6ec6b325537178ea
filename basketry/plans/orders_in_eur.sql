-- Current orders with amounts in euros at the rate dated the first of the month.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
),
rates AS (
  SELECT c.country_code AS rate_country, f.currency_exchange_date AS rate_date, f.rate_eu
  FROM countries c JOIN fx_rates f ON c.currency_id = f.currency_id
)
SELECT o.order_id, o.registered_date, o.country.country_code AS country_code, r.rate_eu,
  CASE WHEN r.rate_eu <> 0 THEN CAST(o.total_amount AS DOUBLE) / CAST(r.rate_eu AS DOUBLE) END AS total_amount_eur,
  CASE WHEN r.rate_eu <> 0 THEN CAST(o.discount_amount AS DOUBLE) / CAST(r.rate_eu AS DOUBLE) END AS discount_amount_eur,
  CASE WHEN r.rate_eu <> 0 THEN CAST(o.amount_no_discount AS DOUBLE) / CAST(r.rate_eu AS DOUBLE) END AS amount_no_discount_eur
FROM cur o LEFT JOIN rates r ON o.country.country_code = r.rate_country AND CAST(date_trunc('month', o.registered_date) AS DATE) = r.rate_date
