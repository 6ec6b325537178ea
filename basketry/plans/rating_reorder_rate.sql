WITH current AS (
    SELECT * FROM order_facts QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
), buyers AS (
    SELECT order_id, "user".id AS user_id, restaurant.id AS partner_id, registered_at, registered_date,
           business_type.business_type_name AS business_type_name
    FROM current WHERE confirmed_order = 1 AND "user".id IS NOT NULL
), answers AS (
    SELECT DISTINCT order_id, question_category, answer FROM (
        SELECT order_id, id, question_category, any_value(option_id) AS answer
        FROM survey_answers WHERE option_selected
        GROUP BY order_id, id, question_category HAVING count(DISTINCT option_id) = 1)
), judged AS (
    SELECT b.*, a.question_category, a.answer,
           EXISTS (SELECT 1 FROM buyers n WHERE n.user_id = b.user_id AND n.registered_at > b.registered_at
                   AND n.registered_date <= b.registered_date + 60) AS back,
           EXISTS (SELECT 1 FROM buyers n WHERE n.user_id = b.user_id AND n.partner_id = b.partner_id
                   AND n.registered_at > b.registered_at AND n.registered_date <= b.registered_date + 60) AS same
    FROM buyers b JOIN answers a ON a.order_id = b.order_id::VARCHAR
    WHERE b.registered_date <= (SELECT max(registered_date) FROM current) - 60
)
SELECT business_type_name, question_category, answer, count(*) AS orders,
       count(*) FILTER (back) AS came_back, count(*) FILTER (same) AS same_store,
       count(*) FILTER (back) / count(*) AS came_back_rate, count(*) FILTER (same) / count(*) AS same_store_rate
FROM judged GROUP BY business_type_name, question_category, answer
