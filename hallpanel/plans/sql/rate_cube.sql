-- Sums and ratio-of-sums rates per hall, family model and day of month, with totals.
WITH r AS (
  SELECT u.hall_id, m.name AS model_name, dayofmonth(u.date) AS day, u.game, u.medals, u.bb, u.rb
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  WHERE u.hall_id IN (SELECT hall_id FROM halls) AND contains(m.name, 'クラウン')
    AND u.date BETWEEN last_day(DATE '2025-06-20' - INTERVAL 6 MONTH) AND DATE '2025-06-20'
), c AS (
  SELECT hall_id, model_name, day, grouping(model_name) = 1 AS is_total_row, grouping(day) = 1 AS is_total_col,
         sum(game) AS game, sum(medals) AS medals, sum(bb) AS bb, sum(rb) AS rb
  FROM r GROUP BY GROUPING SETS ((hall_id, model_name, day), (hall_id, model_name), (hall_id, day), (hall_id))
)
SELECT *,
  round_even((CAST(medals AS DOUBLE) + 3.0 * game) / nullif(3.0 * game, 0) * 1000.0, 0) / 1000.0 AS medal_rate,
  round_even(CAST(game AS DOUBLE) / nullif(rb, 0) * 10.0, 0) / 10.0 AS rb_rate,
  round_even(CAST(game AS DOUBLE) / nullif(bb + rb, 0) * 10.0, 0) / 10.0 AS total_rate
FROM c
