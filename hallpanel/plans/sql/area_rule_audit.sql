-- Area-map defects: overlapping rule pairs, inverted ranges, units in no rule, halls without a map.
WITH rules AS (
  SELECT hall_id, CAST(unnest(range(1, len(rules) + 1)) AS INTEGER) AS rule_order, unnest(rules) AS x FROM area_maps
)
SELECT a.hall_id, 'overlap' AS issue, a.rule_order, b.rule_order AS other_rule, CAST(NULL AS BIGINT) AS unit_no
FROM rules a JOIN rules b ON a.hall_id = b.hall_id AND a.rule_order < b.rule_order
WHERE a.x.start <= a.x."end" AND b.x.start <= b.x."end" AND a.x.start <= b.x."end" AND b.x.start <= a.x."end"
UNION ALL
SELECT hall_id, 'inverted', rule_order, NULL, NULL FROM rules
WHERE x.start IS NULL OR x."end" IS NULL OR x.start > x."end"
UNION ALL
SELECT u.hall_id, 'unmatched', NULL, NULL, u.unit_no FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
WHERE u.hall_id IN (SELECT hall_id FROM area_maps) AND NOT EXISTS (
  SELECT 1 FROM rules r WHERE r.hall_id = u.hall_id AND r.x.start <= u.unit_no AND u.unit_no <= r.x."end")
UNION ALL
SELECT DISTINCT hall_id, 'no_map', NULL, NULL, NULL FROM unit_results WHERE hall_id NOT IN (SELECT hall_id FROM area_maps)
