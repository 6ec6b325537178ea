-- Confirmed orders, buyers and GMV per country and month, local and in euros.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
),
rates AS (
  SELECT c.country_code AS rate_country, f.currency_exchange_date AS rate_date, f.rate_eu
  FROM countries c JOIN fx_rates f ON c.currency_id = f.currency_id
),
one_rate AS (
  SELECT rate_country, rate_date,
    CASE WHEN count(DISTINCT rate_eu) = 1 AND max(rate_eu) <> 0 THEN max(rate_eu) END AS rate
  FROM rates GROUP BY 1, 2
),
o AS (
  SELECT c.order_id, c."user".id AS user_id, c.country.country_code AS country_code,
    CAST(date_trunc('month', c.registered_date) AS DATE) AS month, c.total_amount, c.discount_amount,
    CAST(c.total_amount AS DOUBLE) / CAST(r.rate AS DOUBLE) AS gmv_eur,
    CAST(c.discount_amount AS DOUBLE) / CAST(r.rate AS DOUBLE) AS discount_eur
  FROM cur c LEFT JOIN one_rate r ON r.rate_country = c.country.country_code
    AND r.rate_date = CAST(date_trunc('month', c.registered_date) AS DATE)
  WHERE c.confirmed_order = 1
)
SELECT country_code, month, CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT user_id) AS BIGINT) AS buyers,
  CAST(sum(total_amount) AS DECIMAL(38,2)) AS gmv_local, sum(gmv_eur) AS gmv_eur, sum(discount_eur) AS discount_eur,
  CAST(count(CASE WHEN gmv_eur IS NULL THEN 1 END) AS BIGINT) AS orders_without_rate
FROM o GROUP BY 1, 2
