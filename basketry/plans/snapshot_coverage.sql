-- Per listing: snapshot coverage of July 2025.
WITH days AS (
  SELECT remote_vendor_id, remote_product_id, snapshot_date,
    count(master_category_names.level_one) AS n_cat
  FROM product_snapshots WHERE snapshot_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  GROUP BY 1, 2, 3
),
cats AS (
  SELECT remote_vendor_id, remote_product_id, count(DISTINCT master_category_names.level_one) AS categories
  FROM product_snapshots WHERE snapshot_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  GROUP BY 1, 2
)
SELECT d.remote_vendor_id, d.remote_product_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
  CAST(count(*) AS BIGINT) AS days_present,
  CAST(date_diff('day', min(snapshot_date), max(snapshot_date)) + 1 - count(*) AS BIGINT) AS gap_days,
  CAST(any_value(c.categories) AS BIGINT) AS categories,
  CAST(count(CASE WHEN n_cat = 0 THEN 1 END) AS BIGINT) AS null_category_days
FROM days d JOIN cats c ON c.remote_vendor_id = d.remote_vendor_id AND c.remote_product_id = d.remote_product_id
GROUP BY 1, 2
