-- The loaded order table: latest version of each order among rows with a user and a store.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
  FROM order_facts WHERE "user".id IS NOT NULL AND restaurant.id IS NOT NULL
) WHERE rn = 1
