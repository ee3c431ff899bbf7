-- Medal rate per hall, area and day of month, with totals; area from the first matching rule.
WITH rules AS (
  SELECT hall_id, unnest(range(1, len(rules) + 1)) AS rule_order, unnest(rules) AS x FROM area_maps
), unit_area AS (
  SELECT u.hall_id, u.unit_no, arg_min(x.area, rule_order) AS area
  FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
  JOIN rules ON rules.hall_id = u.hall_id AND x.start <= u.unit_no AND u.unit_no <= x."end"
  GROUP BY ALL
), r AS (
  SELECT u.hall_id, coalesce(a.area, 'other') AS area, dayofmonth(u.date) AS day,
         CAST(u.game AS DOUBLE) AS game, CAST(u.medals AS DOUBLE) AS medals
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  LEFT JOIN unit_area a ON a.hall_id = u.hall_id AND a.unit_no = u.unit_no
  WHERE u.hall_id IN (SELECT hall_id FROM halls) AND contains(m.name, 'クラウン')
    AND u.date BETWEEN last_day(DATE '2025-06-20' - INTERVAL 6 MONTH) AND DATE '2025-06-20'
)
SELECT hall_id, area, day, grouping(area) = 1 AS is_total_row, grouping(day) = 1 AS is_total_col,
       round_even((sum(medals) + 3.0 * sum(game)) / nullif(3.0 * sum(game), 0) * 1000.0, 0) / 1000.0 AS medal_rate
FROM r GROUP BY GROUPING SETS ((hall_id, area, day), (hall_id, area), (hall_id, day), (hall_id))
