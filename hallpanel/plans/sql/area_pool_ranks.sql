-- The 7-date medal sum and the daily ranks of units and of their pooled bank, 2024-06-25 to 2024-07-10.
WITH rules AS (
  SELECT hall_id, unnest(range(1, len(rules) + 1)) AS rule_order, unnest(rules) AS x FROM area_maps
), unit_area AS (
  SELECT u.hall_id, u.unit_no, arg_min(x.area, rule_order) AS area
  FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
  JOIN rules ON rules.hall_id = u.hall_id AND x.start <= u.unit_no AND u.unit_no <= x."end"
  GROUP BY ALL
), r AS (
  SELECT u.hall_id, coalesce(a.area, 'other') AS area, m.name AS model_name, u.date, u.unit_no, u.game, u.medals
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  LEFT JOIN unit_area a ON a.hall_id = u.hall_id AND a.unit_no = u.unit_no
  WHERE contains(m.name, 'クラウン')
    AND u.date BETWEEN DATE '2025-06-20' - INTERVAL 360 DAY AND DATE '2025-06-20' - INTERVAL 345 DAY
), pooled AS (
  SELECT hall_id, area, model_name, date, unit_no, false AS is_pool, sum(game) AS game, sum(medals) AS medals FROM r GROUP BY ALL
  UNION ALL
  SELECT hall_id, area, model_name, date, NULL, true, sum(game), sum(medals) FROM r GROUP BY ALL
), indexed AS (
  SELECT *, dense_rank() OVER (PARTITION BY hall_id, area, model_name ORDER BY date) AS idx FROM pooled
), summed AS (
  SELECT a.hall_id, a.area, a.model_name, a.date, a.unit_no, a.is_pool, a.game, a.medals,
         CASE WHEN count(b.medals) = 7 THEN sum(b.medals) END AS sum7
  FROM indexed a JOIN indexed b ON a.hall_id = b.hall_id AND a.area = b.area AND a.model_name = b.model_name
   AND a.unit_no IS NOT DISTINCT FROM b.unit_no AND a.is_pool = b.is_pool AND b.idx BETWEEN a.idx - 6 AND a.idx
  GROUP BY ALL
)
SELECT *,
  CASE WHEN is_pool THEN NULL WHEN sum7 IS NULL THEN 0 ELSE rank() OVER (peers ORDER BY sum7 NULLS LAST) END AS rank_sum7,
  CASE WHEN is_pool THEN NULL WHEN game IS NULL THEN 0 ELSE rank() OVER (peers ORDER BY game NULLS LAST) END AS rank_game
FROM summed WINDOW peers AS (PARTITION BY hall_id, area, model_name, date, is_pool)
