-- Medal rate per hall, family model and day of month over the six-month window, with totals.
WITH r AS (
  SELECT u.hall_id, m.name AS model_name, dayofmonth(u.date) AS day,
         CAST(u.game AS DOUBLE) AS game, CAST(u.medals AS DOUBLE) AS medals
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  WHERE u.hall_id IN (SELECT hall_id FROM halls) AND contains(m.name, 'クラウン')
    AND u.date BETWEEN last_day(DATE '2025-06-20' - INTERVAL 6 MONTH) AND DATE '2025-06-20'
)
SELECT hall_id, model_name, day, grouping(model_name) = 1 AS is_total_row, grouping(day) = 1 AS is_total_col,
       round_even((sum(medals) + 3.0 * sum(game)) / nullif(3.0 * sum(game), 0) * 1000.0, 0) / 1000.0 AS medal_rate
FROM r GROUP BY GROUPING SETS ((hall_id, model_name, day), (hall_id, model_name), (hall_id, day), (hall_id))
