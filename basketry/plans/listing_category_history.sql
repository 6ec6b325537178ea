WITH days AS (
    SELECT DISTINCT remote_vendor_id, remote_product_id, snapshot_date AS day, master_category_names.level_one AS level_one
    FROM product_snapshots
), starts AS (
    SELECT remote_vendor_id, remote_product_id, day, level_one
    FROM days
    WINDOW w AS (PARTITION BY remote_vendor_id, remote_product_id ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR level_one IS DISTINCT FROM lag(level_one) OVER w
), periods AS (
    SELECT *, lead(day) OVER (PARTITION BY remote_vendor_id, remote_product_id ORDER BY day) AS valid_to FROM starts
)
SELECT p.remote_vendor_id, p.remote_product_id, p.day AS valid_from, p.valid_to, p.level_one,
       max(d.day) AS last_seen, count(*) AS days_seen
FROM periods p
JOIN days d ON d.remote_vendor_id = p.remote_vendor_id AND d.remote_product_id = p.remote_product_id
     AND d.day >= p.day AND (p.valid_to IS NULL OR d.day < p.valid_to)
GROUP BY ALL
