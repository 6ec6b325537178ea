-- Per country and month start: whether one usable euro rate exists.
WITH months AS (
  SELECT c.country_code, c.currency_id, CAST(m AS DATE) AS month
  FROM countries c, generate_series(DATE '2025-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) g(m)
),
r AS (
  SELECT currency_id, currency_exchange_date AS month, count(*) AS n, count(DISTINCT rate_eu) AS nd,
    max(abs(rate_eu)) AS largest
  FROM fx_rates GROUP BY 1, 2
)
SELECT m.country_code, m.currency_id, m.month, CAST(coalesce(r.n, 0) AS BIGINT) AS rate_rows,
  CAST(coalesce(r.nd, 0) AS BIGINT) AS distinct_rates,
  CASE WHEN coalesce(r.n, 0) = 0 THEN 'missing' WHEN r.largest = 0 THEN 'zero' WHEN r.nd > 1 THEN 'conflict'
       ELSE 'ok' END AS status
FROM months m LEFT JOIN r ON r.currency_id = m.currency_id AND r.month = m.month
