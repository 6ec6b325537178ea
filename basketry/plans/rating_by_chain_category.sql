-- Valid ratings per catalog chain and category.
WITH stars AS (
  SELECT order_id, id, question_category,
    count(DISTINCT CASE WHEN option_selected THEN option_id END) AS n_sel,
    max(CASE WHEN option_selected THEN option_id END) AS opt,
    max(answered_at) AS answered_at
  FROM survey_answers WHERE starts_with(question_category, 'stars-')
  GROUP BY order_id, id, question_category
),
checked AS (
  SELECT order_id, id, question_category,
    CASE WHEN n_sel = 0 THEN 'none_selected' WHEN n_sel > 1 THEN 'several_selected'
         WHEN opt NOT IN ('1', '2', '3', '4', '5') THEN 'not_a_rating' ELSE 'ok' END AS status,
    CASE WHEN n_sel = 1 AND opt IN ('1', '2', '3', '4', '5') THEN CAST(opt AS INTEGER) END AS rating,
    answered_at
  FROM stars
),
ok AS (SELECT * FROM checked WHERE status = 'ok'),
l AS (
  SELECT DISTINCT CAST(remote_product_id AS VARCHAR) AS pid, chain_name, master_category_names.level_one AS level_one
  FROM vendor_products
)
SELECT l.chain_name, l.level_one, CAST(count(*) AS BIGINT) AS ratings, avg(o.rating) AS mean_rating,
  avg(CASE WHEN o.rating <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM ok o JOIN l ON l.pid = o.id GROUP BY 1, 2
