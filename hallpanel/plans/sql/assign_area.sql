-- The area of every distinct (hall, unit): first rule in list order covering it, else 'other'.
WITH rules AS (
  SELECT hall_id, unnest(range(1, len(rules) + 1)) AS rule_order, unnest(rules) AS x FROM area_maps
), hit AS (
  SELECT u.hall_id, u.unit_no, min(rule_order) AS rule_order
  FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
  JOIN rules ON rules.hall_id = u.hall_id AND x.start <= u.unit_no AND u.unit_no <= x."end"
  GROUP BY ALL
)
SELECT u.hall_id, u.unit_no, coalesce(rules.x.area, 'other') AS area, CAST(hit.rule_order AS INTEGER) AS rule_order
FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
LEFT JOIN hit ON hit.hall_id = u.hall_id AND hit.unit_no = u.unit_no
LEFT JOIN rules ON rules.hall_id = hit.hall_id AND rules.rule_order = hit.rule_order
