-- Model, area and unit rate reports for two run dates and three windows each, with totals.
WITH rules AS (
  SELECT hall_id, unnest(range(1, len(rules) + 1)) AS rule_order, unnest(rules) AS x FROM area_maps
), unit_area AS (
  SELECT u.hall_id, u.unit_no, arg_min(x.area, rule_order) AS area
  FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
  JOIN rules ON rules.hall_id = u.hall_id AND x.start <= u.unit_no AND u.unit_no <= x."end"
  GROUP BY ALL
), runs AS (
  SELECT a AS as_of, 'rate_daily' AS window_kind, last_day(a - INTERVAL 6 MONTH) AS first, a AS last
  FROM (VALUES (DATE '2025-01-15'), (DATE '2025-06-20')) t(a)
  UNION ALL
  SELECT a, 'rate_standalone', last_day(a - INTERVAL 6 MONTH), last_day(a - INTERVAL 1 MONTH)
  FROM (VALUES (DATE '2025-01-15'), (DATE '2025-06-20')) t(a)
  UNION ALL
  SELECT a, 'history', a - 38, a FROM (VALUES (DATE '2025-01-15'), (DATE '2025-06-20')) t(a)
), r AS (
  SELECT runs.as_of, runs.window_kind, u.hall_id, m.name AS model_name, coalesce(a.area, 'other') AS area, u.unit_no,
         CAST(dayofmonth(u.date) AS INTEGER) AS day, u.game, u.medals
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  JOIN runs ON u.date BETWEEN runs.first AND runs.last
  LEFT JOIN unit_area a ON a.hall_id = u.hall_id AND a.unit_no = u.unit_no
  WHERE u.hall_id IN (SELECT hall_id FROM halls) AND contains(m.name, 'クラウン')
), labelled AS (
  SELECT 'model' AS report, as_of, window_kind, hall_id, model_name, NULL AS area, NULL AS unit_no, day, game, medals FROM r
  UNION ALL SELECT 'area', as_of, window_kind, hall_id, NULL, area, NULL, day, game, medals FROM r
  UNION ALL SELECT 'unit', as_of, window_kind, hall_id, NULL, area, unit_no, day, game, medals FROM r
)
SELECT as_of, window_kind, report, hall_id, model_name, area, unit_no, day, grouping(model_name) = 1 AS is_total_row,
       grouping(day) = 1 AS is_total_col, sum(game) AS game, sum(medals) AS medals,
       round_even((sum(medals) + 3.0 * sum(game)) / nullif(3.0 * sum(game), 0) * 1000.0, 0) / 1000.0 AS medal_rate
FROM labelled GROUP BY GROUPING SETS (
  (as_of, window_kind, report, hall_id, model_name, area, unit_no, day), (as_of, window_kind, report, hall_id, model_name, area, unit_no),
  (as_of, window_kind, report, hall_id, day), (as_of, window_kind, report, hall_id))
