-- Monthly people, runs and distinct queries per referenced table.
WITH t AS (
  SELECT user_email, query, CAST(date_trunc('month', execution_date) AS DATE) AS month,
    unnest(list_distinct(list_filter(list_transform(referenced_tables, lambda x: lower(trim(x))), lambda x: x IS NOT NULL))) AS table_name
  FROM query_log WHERE referenced_tables IS NOT NULL
)
SELECT table_name, month, CAST(count(DISTINCT user_email) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(DISTINCT query) AS BIGINT) AS distinct_queries
FROM t GROUP BY 1, 2
