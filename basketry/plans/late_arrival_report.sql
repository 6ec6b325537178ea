-- Per order day: orders, late first arrivals and the longest delay.
WITH per_order AS (
  SELECT order_id, arg_max_null(registered_date, ingested_at) AS registered_date,
    arg_max_null(registered_at, ingested_at) AS registered_at, min(ingested_at) AS first_arrival
  FROM order_facts GROUP BY order_id
),
d AS (SELECT *, (epoch_us(first_arrival) - epoch_us(registered_at)) / 3600000000.0 AS delay FROM per_order)
SELECT registered_date, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(CASE WHEN delay > 24 THEN 1 END) AS BIGINT) AS late_orders,
  CAST(max(delay) AS DOUBLE) AS max_delay_hours,
  count(CASE WHEN delay > 24 THEN 1 END) / count(*) AS late_share
FROM d GROUP BY registered_date
