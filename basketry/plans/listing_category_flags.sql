-- Seventeen category flags per listing and snapshot day of July 2025.
SELECT *,
  coalesce(level_one IN ('Produce', 'Meat / Seafood'), false) AS ultra_fresh,
  coalesce(level_one IN ('Meat / Seafood'), false) AS meat,
  coalesce(level_one IN ('Ready To Consume', 'Dairy / Chilled / Eggs', 'Bread / Bakery'), false) AS fresh,
  coalesce(level_one = 'Produce', false) AS Produce,
  coalesce(level_one = 'Meat / Seafood', false) AS Meat_Seafood,
  coalesce(level_one = 'BWS', false) AS BWS,
  coalesce(level_one = 'Beverages', false) AS Beverages,
  coalesce(level_one = 'Bread / Bakery', false) AS Bread_Bakery,
  coalesce(level_one = 'Dairy / Chilled / Eggs', false) AS Dairy_Chilled_Eggs,
  coalesce(level_one = 'Frozen', false) AS Frozen,
  coalesce(level_one = 'General Merchandise', false) AS General_Merchandise,
  coalesce(level_one = 'Home / Pet', false) AS Home_Pet,
  coalesce(level_one = 'Packaged Foods', false) AS Packaged_Foods,
  coalesce(level_one = 'Personal Care / Baby / Health', false) AS Personal_Care_Baby_health,
  coalesce(level_one = 'Ready To Consume', false) AS Ready_Consume,
  coalesce(level_one = 'Smoking / Tobacco', false) AS Smoking_Tobacco,
  coalesce(level_one = 'Snacks', false) AS Snacks
FROM (
  SELECT DISTINCT snapshot_date, remote_vendor_id, remote_product_id, master_category_names.level_one AS level_one
  FROM product_snapshots WHERE snapshot_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
)
