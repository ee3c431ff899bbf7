-- Payout of machines installed at least 30 days after the hall's first date, by age, beside the
-- hall's settled machines on the same dates.
WITH r AS (
  SELECT u.hall_id, m.name AS model_name, u.unit_no, u.date, u.game, u.medals,
         min(u.date) OVER (PARTITION BY u.hall_id, m.name, u.unit_no) AS first_date,
         min(u.date) OVER (PARTITION BY u.hall_id) AS hall_date
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
), aged AS (
  SELECT *, CASE WHEN first_date - hall_date < 30 THEN NULL WHEN date - first_date <= 6 THEN 'week'
                 WHEN date - first_date <= 29 THEN 'month' ELSE 'later' END AS period
  FROM r
), rates AS (
  SELECT hall_id, model_name, period, count(DISTINCT unit_no) AS units, count(*) AS unit_days, sum(game) AS game,
         sum(medals) AS medals,
         round_even((sum(medals) + 3.0 * sum(game)) / nullif(3.0 * sum(game), 0) * 1000.0, 0) / 1000.0 AS medal_rate
  FROM aged WHERE period IS NOT NULL GROUP BY ALL
), settled AS (
  SELECT n.hall_id, n.model_name, n.period,
         round_even((sum(s.medals) + 3.0 * sum(s.game)) / nullif(3.0 * sum(s.game), 0) * 1000.0, 0) / 1000.0 AS settled_rate
  FROM (SELECT DISTINCT hall_id, model_name, period, date FROM aged WHERE period IS NOT NULL) n
  JOIN aged s ON s.hall_id = n.hall_id AND s.date = n.date AND s.period IS NULL
  GROUP BY ALL
)
SELECT r.*, s.settled_rate, r.medal_rate - s.settled_rate AS lift
FROM rates r LEFT JOIN settled s ON s.hall_id = r.hall_id AND s.model_name = r.model_name AND s.period = r.period
