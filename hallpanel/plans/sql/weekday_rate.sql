-- Medal rate per hall, family model and weekday (Monday 0), with all-family weekday totals.
WITH r AS (
  SELECT u.hall_id, m.name AS model_name, isodow(u.date) - 1 AS weekday, u.game, u.medals
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  WHERE contains(m.name, 'クラウン')
)
SELECT hall_id, model_name, weekday, grouping(model_name) = 1 AS is_total, sum(game) AS game, sum(medals) AS medals,
       round_even((CAST(sum(medals) AS DOUBLE) + 3.0 * sum(game)) / nullif(3.0 * sum(game), 0) * 1000.0, 0) / 1000.0
         AS medal_rate
FROM r GROUP BY GROUPING SETS ((hall_id, model_name, weekday), (hall_id, weekday))
