-- Who ran queries touching a table name in the six months before 2026-02-01.
SELECT DISTINCT user_email, execution_date, query FROM query_log
WHERE coalesce(len(referenced_tables) > 0, false) AND execution_date >= DATE '2025-08-01'
  AND lower(query) LIKE '%reports.fresh_badges%'
