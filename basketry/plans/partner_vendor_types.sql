-- Every distinct store record under the three vendor-type schemes.
SELECT *,
  CASE WHEN is_darkstore THEN 'DMart' WHEN is_aaa THEN 'AAA' ELSE 'Local Store' END AS flag_type,
  CASE WHEN coalesce(regexp_matches(lower(partner_name), 'ownmart|omt'), false) THEN 'DMart' WHEN is_aaa THEN 'AAA' ELSE 'Local Store' END AS name_type,
  CASE WHEN business_description = 'Restaurant' THEN 'FOOD'
       WHEN business_description IN ('Courier', 'Courier Business') THEN 'Courier'
       WHEN coalesce(regexp_matches(lower(partner_name), 'ownmart|omt'), false) THEN 'DMart' WHEN is_aaa THEN 'AAA' ELSE 'Local Store' END AS vertical_type
FROM (
  SELECT DISTINCT partner_id, partner_name, business_type.business_type_description AS business_description,
    is_darkstore, is_aaa, franchise.franchise_name AS franchise_name
  FROM partners
)
