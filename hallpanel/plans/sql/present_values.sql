-- Family models and areas present in each hall's six-month report window.
WITH rules AS (
  SELECT hall_id, unnest(range(1, len(rules) + 1)) AS rule_order, unnest(rules) AS x FROM area_maps
), unit_area AS (
  SELECT u.hall_id, u.unit_no, arg_min(x.area, rule_order) AS area
  FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
  JOIN rules ON rules.hall_id = u.hall_id AND x.start <= u.unit_no AND u.unit_no <= x."end"
  GROUP BY ALL
), r AS (
  SELECT u.hall_id, m.name AS model_name, coalesce(a.area, 'other') AS area
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  LEFT JOIN unit_area a ON a.hall_id = u.hall_id AND a.unit_no = u.unit_no
  WHERE u.hall_id IN (SELECT hall_id FROM halls) AND contains(m.name, 'クラウン')
    AND u.date BETWEEN last_day(DATE '2025-06-20' - INTERVAL 6 MONTH) AND DATE '2025-06-20'
)
SELECT DISTINCT hall_id, 'model' AS kind, model_name AS value FROM r
UNION
SELECT DISTINCT hall_id, 'area', area FROM r
