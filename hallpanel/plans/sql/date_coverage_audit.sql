-- Calendar days in 2024-01-01..2025-06-20 with no result row, per hall, with the count.
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2025-06-21', INTERVAL 1 DAY) t(d)),
gaps AS (
  SELECT h.hall_id, days.date FROM halls h CROSS JOIN days
  WHERE NOT EXISTS (SELECT 1 FROM unit_results u WHERE u.hall_id = h.hall_id AND u.date = days.date)
)
SELECT hall_id, date, count(*) OVER (PARTITION BY hall_id) AS missing_days FROM gaps
