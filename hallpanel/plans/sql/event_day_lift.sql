-- Medal rate on days ending in 1 or 5 against other days, per hall and model.
WITH r AS (
  SELECT u.hall_id, m.name AS model_name, u.date, u.game, u.medals, dayofmonth(u.date) % 10 IN (1, 5) AS ev
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
), g AS (
  SELECT hall_id, model_name,
    count(DISTINCT date) FILTER (WHERE ev) AS event_days, count(DISTINCT date) FILTER (WHERE NOT ev) AS other_days,
    round_even((CAST(sum(medals) FILTER (WHERE ev) AS DOUBLE) + 3.0 * sum(game) FILTER (WHERE ev))
      / nullif(3.0 * sum(game) FILTER (WHERE ev), 0) * 1000.0, 0) / 1000.0 AS event_rate,
    round_even((CAST(sum(medals) FILTER (WHERE NOT ev) AS DOUBLE) + 3.0 * sum(game) FILTER (WHERE NOT ev))
      / nullif(3.0 * sum(game) FILTER (WHERE NOT ev), 0) * 1000.0, 0) / 1000.0 AS other_rate
  FROM r GROUP BY ALL
)
SELECT *, event_rate - other_rate AS lift FROM g
