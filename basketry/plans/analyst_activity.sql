-- Per person: active days, runs, distinct queries and share of runs without tables.
SELECT user_email, min(execution_date) AS first_date, max(execution_date) AS last_date,
  CAST(count(DISTINCT execution_date) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(DISTINCT query) AS BIGINT) AS distinct_queries,
  avg(CASE WHEN coalesce(len(referenced_tables) > 0, false) THEN 0.0 ELSE 1.0 END) AS no_table_share
FROM query_log GROUP BY 1
