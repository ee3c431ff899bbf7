-- Medal rate per hall and date over all models, ranked within the hall (best first).
WITH d AS (
  SELECT hall_id, date, count(*) AS units, sum(game) AS game, sum(medals) AS medals,
         round_even((CAST(sum(medals) AS DOUBLE) + 3.0 * sum(game)) / nullif(3.0 * sum(game), 0) * 1000.0, 0) / 1000.0
           AS medal_rate
  FROM unit_results GROUP BY hall_id, date
)
SELECT d.*, CASE WHEN medal_rate IS NULL THEN NULL
                 ELSE rank() OVER (PARTITION BY hall_id ORDER BY medal_rate DESC NULLS LAST) END AS day_rank
FROM d
