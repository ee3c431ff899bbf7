-- Inclusive date range of each report kind for 2025-06-20, with the result rows inside.
WITH a AS (SELECT DATE '2025-06-20' AS d), w AS (
  SELECT 'rate_daily' AS kind, CAST(last_day(d - INTERVAL 6 MONTH) AS DATE) AS start, d AS "end" FROM a
  UNION ALL SELECT 'rate_standalone', CAST(last_day(d - INTERVAL 6 MONTH) AS DATE), CAST(last_day(d - INTERVAL 1 MONTH) AS DATE) FROM a
  UNION ALL SELECT 'history', CAST(d - INTERVAL 38 DAY AS DATE), d FROM a
  UNION ALL SELECT 'history_standalone', CAST(d - INTERVAL 36 DAY AS DATE), d FROM a
  UNION ALL SELECT 'notebook_rate', CAST(date_trunc('month', d) - INTERVAL 6 MONTH AS DATE), d FROM a
  UNION ALL SELECT 'month_report', CAST(date_trunc('month', d) - INTERVAL 100 MONTH AS DATE), d FROM a
  UNION ALL SELECT 'notebook_history', CAST(date_trunc('month', d) - INTERVAL 1 MONTH - INTERVAL 6 DAY AS DATE), d FROM a
  UNION ALL SELECT 'unit_grid', CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE), CAST(last_day(d) AS DATE) FROM a
  UNION ALL SELECT 'pooled', CAST(d - INTERVAL 360 DAY AS DATE), CAST(d - INTERVAL 345 DAY AS DATE) FROM a
)
SELECT kind, start, "end", (SELECT count(*) FROM unit_results u WHERE u.date BETWEEN w.start AND w."end") AS rows
FROM w
