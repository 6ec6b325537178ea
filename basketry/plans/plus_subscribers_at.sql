-- Users with an active loyalty subscription on 2025-07-31.
WITH plus AS (
  SELECT DISTINCT user_id FROM subscriptions
  WHERE start_date <= DATE '2025-07-31' AND (inactive_date IS NULL OR inactive_date > DATE '2025-07-31')
)
SELECT * FROM plus
