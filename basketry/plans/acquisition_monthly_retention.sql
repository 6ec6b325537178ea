-- Monthly retention of acquisition-month cohorts.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
),
coh AS (
  SELECT user_id, CAST(date_trunc('month', min(registered_date_partition)) AS DATE) AS cohort_month
  FROM customer_orders WHERE acq GROUP BY user_id
),
act AS (
  SELECT DISTINCT "user".id AS user_id, CAST(date_trunc('month', registered_date) AS DATE) AS month
  FROM cur WHERE confirmed_order = 1
),
hits AS (
  SELECT c.cohort_month,
    CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset,
    count(*) AS active_users
  FROM act a JOIN coh c ON a.user_id = c.user_id
  GROUP BY 1, 2
),
latest AS (SELECT max(registered_date) AS d FROM order_facts),
grid AS (
  SELECT cohort_month, count(*) AS cohort_users FROM coh GROUP BY 1
),
cells AS (
  SELECT g.cohort_month, CAST(k AS INTEGER) AS month_offset, g.cohort_users
  FROM grid g, latest l,
    range(0, (year(l.d) * 12 + month(l.d)) - (year(g.cohort_month) * 12 + month(g.cohort_month)) + 1) t(k)
)
SELECT c.cohort_month, c.month_offset, CAST(c.cohort_users AS BIGINT) AS cohort_users,
  CAST(coalesce(h.active_users, 0) AS BIGINT) AS active_users, coalesce(h.active_users, 0) / c.cohort_users AS retention
FROM cells c LEFT JOIN hits h ON h.cohort_month = c.cohort_month AND h.month_offset = c.month_offset
