-- Per user: first confirmed restaurant or coffee order date and last order date.
WITH food AS (
  SELECT user_id,
    min(CASE WHEN nro_order_confirmed_restaurant >= 1 OR nro_order_confirmed_coffee >= 1 THEN registered_date_partition END) AS date_first_food_order,
    max(registered_date_partition) AS date_last_order
  FROM customer_orders GROUP BY user_id
)
SELECT * FROM food
