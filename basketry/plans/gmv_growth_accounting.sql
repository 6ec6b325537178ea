WITH buyers AS (
    SELECT country.country_code AS country_code, date_trunc('month', registered_date)::DATE AS month,
           "user".id AS user_id, coalesce(total_amount, 0) AS amount
    FROM (SELECT * FROM order_facts QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1)
    WHERE confirmed_order = 1 AND "user".id IS NOT NULL
), spend AS (
    SELECT country_code, month, user_id, sum(amount) AS spend FROM buyers GROUP BY ALL
), months AS (
    SELECT country_code, unnest(generate_series(min(month), (SELECT max(month) FROM spend), INTERVAL 1 MONTH))::DATE AS month
    FROM spend GROUP BY country_code
), pairs AS (
    SELECT m.country_code, m.month, now.user_id, now.spend AS spend, old.spend AS previous,
           EXISTS (SELECT 1 FROM spend e WHERE e.country_code IS NOT DISTINCT FROM m.country_code
                   AND e.user_id = now.user_id AND e.month < m.month) AS known
    FROM months m
    JOIN spend now ON now.country_code IS NOT DISTINCT FROM m.country_code AND now.month = m.month
    LEFT JOIN spend old ON old.country_code IS NOT DISTINCT FROM m.country_code
         AND old.month = m.month - INTERVAL 1 MONTH AND old.user_id = now.user_id
    UNION ALL
    SELECT m.country_code, m.month, old.user_id, NULL, old.spend, true
    FROM months m
    JOIN spend old ON old.country_code IS NOT DISTINCT FROM m.country_code AND old.month = m.month - INTERVAL 1 MONTH
    WHERE NOT EXISTS (SELECT 1 FROM spend n WHERE n.country_code IS NOT DISTINCT FROM m.country_code
                      AND n.month = m.month AND n.user_id = old.user_id)
)
SELECT m.country_code, m.month,
       coalesce(sum(previous), 0) AS opening,
       coalesce(sum(spend) FILTER (NOT known), 0) AS new_spend,
       coalesce(sum(spend) FILTER (known AND previous IS NULL), 0) AS returned_spend,
       coalesce(sum(spend - previous) FILTER (spend > previous), 0) AS expansion,
       coalesce(sum(previous - spend) FILTER (spend < previous), 0) AS contraction,
       coalesce(sum(previous) FILTER (spend IS NULL), 0) AS lost_spend,
       coalesce(sum(spend), 0) AS closing,
       count(*) FILTER (spend IS NOT NULL AND NOT known) AS new_users,
       count(*) FILTER (spend IS NOT NULL AND known AND previous IS NULL) AS returned_users,
       count(*) FILTER (spend IS NOT NULL AND previous IS NOT NULL) AS kept_users,
       count(*) FILTER (spend IS NULL AND previous IS NOT NULL) AS lost_users
FROM months m LEFT JOIN pairs p ON p.country_code IS NOT DISTINCT FROM m.country_code AND p.month = m.month
GROUP BY m.country_code, m.month
