-- Orders with more than one version: first and last status and arrival.
SELECT order_id, CAST(count(DISTINCT ingested_at) AS BIGINT) AS versions,
  arg_min_null(order_status, ingested_at) AS first_status, arg_max_null(order_status, ingested_at) AS last_status,
  arg_min_null(confirmed_order, ingested_at) AS first_confirmed, arg_max_null(confirmed_order, ingested_at) AS last_confirmed,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM order_facts GROUP BY order_id HAVING count(DISTINCT ingested_at) > 1
