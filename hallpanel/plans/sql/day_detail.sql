-- All seven metrics per hall, area, unit and date on days 9, 19 and 29, with totals.
WITH rules AS (
  SELECT hall_id, unnest(range(1, len(rules) + 1)) AS rule_order, unnest(rules) AS x FROM area_maps
), unit_area AS (
  SELECT u.hall_id, u.unit_no, arg_min(x.area, rule_order) AS area
  FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
  JOIN rules ON rules.hall_id = u.hall_id AND x.start <= u.unit_no AND u.unit_no <= x."end"
  GROUP BY ALL
), r AS (
  SELECT dayofmonth(u.date) AS target_day, u.hall_id, coalesce(a.area, 'other') AS area, u.unit_no, u.date,
         u.game, u.medals, u.bb, u.rb
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  LEFT JOIN unit_area a ON a.hall_id = u.hall_id AND a.unit_no = u.unit_no
  WHERE u.hall_id IN (SELECT hall_id FROM halls) AND contains(m.name, 'クラウン')
    AND u.date BETWEEN last_day(DATE '2025-06-20' - INTERVAL 6 MONTH) AND DATE '2025-06-20'
    AND dayofmonth(u.date) IN (9, 19, 29)
), c AS (
  SELECT target_day, hall_id, area, unit_no, date, grouping(area) = 1 AS is_total_row,
         grouping(date) = 1 AS is_total_col, sum(game) AS game, sum(medals) AS medals, sum(bb) AS bb, sum(rb) AS rb
  FROM r GROUP BY GROUPING SETS ((target_day, hall_id, area, unit_no, date), (target_day, hall_id, area, unit_no),
                                 (target_day, hall_id, date), (target_day, hall_id))
)
SELECT *,
  round_even((CAST(medals AS DOUBLE) + 3.0 * game) / nullif(3.0 * game, 0) * 1000.0, 0) / 1000.0 AS medal_rate,
  round_even(CAST(game AS DOUBLE) / nullif(rb, 0) * 10.0, 0) / 10.0 AS rb_rate,
  round_even(CAST(game AS DOUBLE) / nullif(bb + rb, 0) * 10.0, 0) / 10.0 AS total_rate
FROM c
