-- Stores whose dimension records disagree.
WITH v AS (SELECT *, count(*) AS copies FROM partners GROUP BY ALL)
SELECT partner_id, CAST(count(*) AS BIGINT) AS versions,
  string_agg(DISTINCT partner_name, ' | ' ORDER BY partner_name) AS names,
  coalesce(bool_or(is_aaa) AND NOT bool_and(is_aaa), false) AS aaa_disagrees,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows
FROM v GROUP BY partner_id HAVING count(*) > 1
