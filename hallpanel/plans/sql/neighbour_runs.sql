-- Stretches of three or more neighbouring units of one area that all reached 1.05 on one day.
-- A run starts wherever a unit or the one before it lost, or the area changed.
WITH rules AS (
  SELECT hall_id, unnest(range(1, len(rules) + 1)) AS rule_order, unnest(rules) AS x FROM area_maps
), unit_area AS (
  SELECT u.hall_id, u.unit_no, arg_min(x.area, rule_order) AS area
  FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
  JOIN rules ON rules.hall_id = u.hall_id AND x.start <= u.unit_no AND u.unit_no <= x."end"
  GROUP BY ALL
), line AS (
  SELECT u.hall_id, u.date, u.unit_no, u.result_id, m.name, u.game, u.medals, coalesce(a.area, 'other') AS area,
         coalesce(round_even((u.medals + 3.0 * u.game) / nullif(3.0 * u.game, 0) * 1000.0, 0) / 1000.0 >= 1.05, false) AS wins
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  LEFT JOIN unit_area a ON a.hall_id = u.hall_id AND a.unit_no = u.unit_no
), marked AS (
  SELECT *, CASE WHEN wins AND lag(wins) OVER w AND area = lag(area) OVER w THEN 0 ELSE 1 END AS starts
  FROM line WINDOW w AS (PARTITION BY hall_id, date ORDER BY unit_no, result_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY hall_id, date ORDER BY unit_no, result_id ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
)
SELECT hall_id, date, min(unit_no) AS first_unit, max(unit_no) AS last_unit, any_value(area) AS area, count(*) AS units,
       list_sort(list(DISTINCT name)) AS models, CAST(sum(game) AS BIGINT) AS game, CAST(sum(medals) AS BIGINT) AS medals,
       round_even((sum(medals) + 3.0 * sum(game)) / nullif(3.0 * sum(game), 0) * 1000.0, 0) / 1000.0 AS medal_rate
FROM numbered WHERE wins GROUP BY hall_id, date, run HAVING count(*) >= 3
