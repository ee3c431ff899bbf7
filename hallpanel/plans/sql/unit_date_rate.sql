-- Medal rate per hall, model, unit and date for last and this month, units active on the
-- second newest date of their hall and model in that window, with totals.
WITH r AS (
  SELECT u.hall_id, m.name AS model_name, u.unit_no, u.date, u.game, u.medals, u.rb
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  WHERE u.hall_id IN (SELECT hall_id FROM halls) AND contains(m.name, 'クラウン')
    AND u.date BETWEEN date_trunc('month', DATE '2025-06-20') - INTERVAL 1 MONTH AND last_day(DATE '2025-06-20')
), dates AS (
  SELECT hall_id, model_name, date, dense_rank() OVER (PARTITION BY hall_id, model_name ORDER BY date DESC) AS k
  FROM (SELECT DISTINCT hall_id, model_name, date FROM r)
), active AS (
  SELECT DISTINCT r.hall_id, r.model_name, r.unit_no FROM r
  JOIN dates d ON d.hall_id = r.hall_id AND d.model_name = r.model_name AND d.date = r.date AND d.k = 2
)
SELECT hall_id, model_name, unit_no, date, grouping(model_name) = 1 AS is_total_row, grouping(date) = 1 AS is_total_col,
       round_even((CAST(sum(medals) AS DOUBLE) + 3.0 * sum(game)) / nullif(3.0 * sum(game), 0) * 1000.0, 0) / 1000.0 AS medal_rate
FROM r SEMI JOIN active USING (hall_id, model_name, unit_no)
GROUP BY GROUPING SETS ((hall_id, model_name, unit_no, date), (hall_id, model_name, unit_no), (hall_id, date), (hall_id))
