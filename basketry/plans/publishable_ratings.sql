-- Own-brand ratings that meet the publication minimums.
WITH ratings AS (
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
),
lines AS (
  SELECT order_id, registered_date, partner_id, country_code, currency_id,
         d.product.product_id AS product_id, d.subtotal AS subtotal
  FROM (
    SELECT order_id, registered_date, restaurant.id AS partner_id, country.country_code AS country_code,
           restaurant.country.currency.id AS currency_id, unnest(details) AS d
    FROM cur WHERE registered_date >= DATE '2025-07-07'
  ) WHERE d.subtotal > 0
),
answers AS (
  SELECT order_id AS s_order, id AS s_id, TRY_CAST(option_id AS DECIMAL(18,9)) AS rating
  FROM survey_answers
  WHERE question_category = 'stars-ultra_fresh' AND option_selected = TRUE
),
rated AS (
  SELECT DISTINCT
    a.s_id, l.partner_id, p.partner_name, vp.product_name,
    CASE WHEN p.is_darkstore THEN 'DMart' WHEN p.is_aaa THEN 'AAA' ELSE 'Local Store' END AS vendor_type,
    p.shopper_type, l.country_code, l.order_id, l.product_id, l.subtotal, l.currency_id,
    date_trunc('month', l.registered_date) AS registered_month, a.rating
  FROM lines l
  JOIN answers a ON CAST(l.order_id AS VARCHAR) = a.s_order AND CAST(l.product_id AS VARCHAR) = a.s_id
  LEFT JOIN partners p ON l.partner_id = p.partner_id
  LEFT JOIN vendor_products vp ON l.product_id = vp.remote_product_id
)
SELECT product_id, country_code, product_name, partner_name, vendor_type,
  CAST(((20 * CAST(sum(rating) * 1000000000 AS HUGEINT) + count(rating) * 1000000000)
        // (2 * count(rating) * 1000000000)) AS DECIMAL(18,0)) / 10 AS rating,
  CAST(count(*) AS BIGINT) AS total_ratings,
  CAST(sum(CASE WHEN rating = 1 THEN 1 END) AS BIGINT) AS qty_ratings_1_star,
  CAST(sum(CASE WHEN rating = 2 THEN 1 END) AS BIGINT) AS qty_ratings_2_star,
  CAST(sum(CASE WHEN rating = 3 THEN 1 END) AS BIGINT) AS qty_ratings_3_star,
  CAST(sum(CASE WHEN rating = 4 THEN 1 END) AS BIGINT) AS qty_ratings_4_star,
  CAST(sum(CASE WHEN rating = 5 THEN 1 END) AS BIGINT) AS qty_ratings_5_star
FROM rated
GROUP BY product_id, country_code, product_name, partner_name, vendor_type
),
badges AS (
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_facts
  ) WHERE rn = 1
),
lines AS (
  SELECT order_id, store_id, store_name, d.product.product_id AS product_id, d.quantity AS quantity, d.total AS total
  FROM (
    SELECT order_id, restaurant.id AS store_id, restaurant.name AS store_name, unnest(details) AS d
    FROM cur
    WHERE registered_date > CAST((DATE '2026-02-01' - INTERVAL 1 DAY) - INTERVAL 1 MONTH AS DATE)
      AND confirmed_order = 1
      AND business_type.business_type_name IN ('Market', 'Drinks', 'Shop', 'Pharmacy', 'Kiosks', 'Pets')
  )
),
agg AS (
  SELECT vp.master_category_names.level_one AS categoria_nivel_uno,
         vp.master_category_names.level_two AS categoria_nivel_dos,
         vp.country_code AS pais, vp.chain_name AS cadena, vp.sku,
         CAST(sum(l.quantity) AS BIGINT) AS ventas_unidades,
         CAST(count(DISTINCT l.order_id) AS BIGINT) AS ordenes_unicas,
         CAST(sum(l.total) AS DECIMAL(28,2)) AS gmv,
         string_agg(DISTINCT CAST(vp.remote_product_id AS VARCHAR), ';' ORDER BY CAST(vp.remote_product_id AS VARCHAR)) AS ids_producto_remoto,
         string_agg(DISTINCT l.store_name, ';' ORDER BY l.store_name) AS tiendas,
         string_agg(DISTINCT CAST(l.store_id AS VARCHAR), ';' ORDER BY CAST(l.store_id AS VARCHAR)) AS ids_tienda
  FROM lines l JOIN vendor_products vp ON vp.remote_product_id = l.product_id
  WHERE vp.master_code IS NOT NULL AND vp.master_category_names.level_one IN ('Produce', 'Meat / Seafood')
  GROUP BY 1, 2, 3, 4, 5
),
tot AS (
  SELECT *,
    CAST(sum(ventas_unidades) OVER (PARTITION BY pais, cadena, sku) AS BIGINT) AS ventas_por_cadena_sku,
    CAST(sum(ordenes_unicas) OVER (PARTITION BY pais) AS BIGINT) AS ordenes_por_pais,
    CAST(sum(gmv) OVER (PARTITION BY pais) AS DECIMAL(38,2)) AS gmv_por_pais
  FROM agg
)
SELECT *,
  CAST(CASE WHEN pais = 'ar' THEN
    CASE WHEN ventas_por_cadena_sku >= 34000 THEN 34000 WHEN ventas_por_cadena_sku >= 21000 THEN 21000
         WHEN ventas_por_cadena_sku >= 13000 THEN 13000 WHEN ventas_por_cadena_sku >= 8000 THEN 8000
         WHEN ventas_por_cadena_sku >= 5000 THEN 5000 WHEN ventas_por_cadena_sku >= 3000 THEN 3000
         WHEN ventas_por_cadena_sku >= 2000 THEN 2000 WHEN ventas_por_cadena_sku >= 1000 THEN 1000
         WHEN ventas_por_cadena_sku >= 650 THEN 650 WHEN ventas_por_cadena_sku >= 400 THEN 400
         WHEN ventas_por_cadena_sku >= 250 THEN 250
         ELSE floor(ventas_por_cadena_sku / 100) * 100 END
  ELSE
    CASE WHEN ventas_por_cadena_sku >= 21000 THEN 21000 WHEN ventas_por_cadena_sku >= 13000 THEN 13000
         WHEN ventas_por_cadena_sku >= 8000 THEN 8000 WHEN ventas_por_cadena_sku >= 5000 THEN 5000
         WHEN ventas_por_cadena_sku >= 3000 THEN 3000 WHEN ventas_por_cadena_sku >= 2000 THEN 2000
         WHEN ventas_por_cadena_sku >= 1000 THEN 1000 WHEN ventas_por_cadena_sku >= 800 THEN 800
         WHEN ventas_por_cadena_sku >= 500 THEN 500 WHEN ventas_por_cadena_sku >= 300 THEN 300
         WHEN ventas_por_cadena_sku >= 200 THEN 200 WHEN ventas_por_cadena_sku >= 100 THEN 100
         ELSE floor(ventas_por_cadena_sku / 100) * 100 END
  END AS BIGINT) AS bucket_ventas,
  ((pais = 'ar' AND ventas_por_cadena_sku >= 250) OR (pais <> 'ar' AND ventas_por_cadena_sku >= 100)) AS supera_umbral
FROM tot
)
SELECT DISTINCT product_id, rating, total_ratings FROM ratings
WHERE coalesce(regexp_matches(lower(partner_name), 'ownmart|omt'), false) AND rating >= 2.0 AND total_ratings >= 5
