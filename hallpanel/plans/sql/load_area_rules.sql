-- Each hall's ordered area rules, one numbered rule per row.
SELECT hall_id, CAST(rule_order AS INTEGER) AS rule_order, x.area AS area, x.start AS start, x."end" AS "end"
FROM (SELECT hall_id, unnest(range(1, len(rules) + 1)) AS rule_order, unnest(rules) AS x FROM area_maps)
