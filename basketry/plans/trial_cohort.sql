-- Users whose first dark-store or AAA purchase ever is in July 2025, with the first grocery order.
WITH tu AS (
  SELECT user_id, least(min(first_purchase_date_dmarts), min(first_purchase_date_aaa)) AS d
  FROM customer_orders GROUP BY user_id
),
trial AS (
  SELECT t.user_id, t.d AS first_order_date_qc, min(c.order_id) AS order_id
  FROM tu t LEFT JOIN customer_orders c
    ON c.user_id = t.user_id AND c.registered_date_partition = t.d AND c.business_type_id = 2
  WHERE t.d BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  GROUP BY t.user_id, t.d
)
SELECT * FROM trial
