-- Ranks of medals, each rolling sum and games within hall, model and date (1 = biggest loss).
WITH rules AS (
  SELECT hall_id, unnest(range(1, len(rules) + 1)) AS rule_order, unnest(rules) AS x FROM area_maps
), unit_area AS (
  SELECT u.hall_id, u.unit_no, arg_min(x.area, rule_order) AS area
  FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
  JOIN rules ON rules.hall_id = u.hall_id AND x.start <= u.unit_no AND u.unit_no <= x."end"
  GROUP BY ALL
), r AS (
  SELECT u.hall_id, coalesce(a.area, 'other') AS area, m.name AS model_name, u.unit_no, u.date, u.game, u.bb, u.rb,
         u.medals
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  LEFT JOIN unit_area a ON a.hall_id = u.hall_id AND a.unit_no = u.unit_no
  
), axis AS (
  SELECT hall_id, model_name, date, dense_rank() OVER (PARTITION BY hall_id, model_name ORDER BY date) AS idx,
         dense_rank() OVER (PARTITION BY hall_id, model_name ORDER BY date DESC) AS idx_desc
  FROM (SELECT DISTINCT hall_id, model_name, date FROM r)
), x AS (SELECT r.*, axis.idx, axis.idx_desc FROM r JOIN axis USING (hall_id, model_name, date)
), summed AS (
  SELECT *,
  CASE WHEN count(medals) OVER w3 = 3 THEN sum(medals) OVER w3 END AS sum3,
  CASE WHEN count(medals) OVER w5 = 5 THEN sum(medals) OVER w5 END AS sum5,
  CASE WHEN count(medals) OVER w7 = 7 THEN sum(medals) OVER w7 END AS sum7
  FROM x WINDOW
  w3 AS (PARTITION BY hall_id, area, model_name, unit_no ORDER BY idx RANGE BETWEEN 2 PRECEDING AND CURRENT ROW),
  w5 AS (PARTITION BY hall_id, area, model_name, unit_no ORDER BY idx RANGE BETWEEN 4 PRECEDING AND CURRENT ROW),
  w7 AS (PARTITION BY hall_id, area, model_name, unit_no ORDER BY idx RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT hall_id, model_name, unit_no, date, CAST(CASE WHEN medals IS NULL THEN 0 ELSE rank() OVER (PARTITION BY hall_id, model_name, date ORDER BY medals ASC NULLS LAST) END AS INTEGER) AS rank_medals, CAST(CASE WHEN sum3 IS NULL THEN 0 ELSE rank() OVER (PARTITION BY hall_id, model_name, date ORDER BY sum3 ASC NULLS LAST) END AS INTEGER) AS rank_sum3,
  CAST(CASE WHEN sum5 IS NULL THEN 0 ELSE rank() OVER (PARTITION BY hall_id, model_name, date ORDER BY sum5 ASC NULLS LAST) END AS INTEGER) AS rank_sum5, CAST(CASE WHEN sum7 IS NULL THEN 0 ELSE rank() OVER (PARTITION BY hall_id, model_name, date ORDER BY sum7 ASC NULLS LAST) END AS INTEGER) AS rank_sum7, CAST(CASE WHEN game IS NULL THEN 0 ELSE rank() OVER (PARTITION BY hall_id, model_name, date ORDER BY game ASC NULLS LAST) END AS INTEGER) AS rank_game
FROM summed
