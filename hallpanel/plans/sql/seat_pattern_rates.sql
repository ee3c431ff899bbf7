-- Payout per hall by unit-number ending, repeated digits, match with the date and place in the bank.
WITH rules AS (
  SELECT hall_id, unnest(range(1, len(rules) + 1)) AS rule_order, unnest(rules) AS x FROM area_maps
), unit_rule AS (
  SELECT u.hall_id, u.unit_no, min(rule_order) AS rule_order
  FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
  JOIN rules ON rules.hall_id = u.hall_id AND x.start <= u.unit_no AND u.unit_no <= x."end"
  GROUP BY ALL
), place AS (
  SELECT a.hall_id, a.unit_no,
         least(count(*) FILTER (WHERE b.unit_no <= a.unit_no), count(*) FILTER (WHERE b.unit_no >= a.unit_no)) AS place
  FROM unit_rule a JOIN unit_rule b ON a.hall_id = b.hall_id AND a.rule_order = b.rule_order
  GROUP BY ALL
), seats AS (
  SELECT hall_id, 'last_digit' AS pattern, right(CAST(unit_no AS VARCHAR), 1) AS value, game, medals FROM unit_results
  UNION ALL
  SELECT hall_id, 'repdigit', CASE WHEN regexp_matches(CAST(unit_no AS VARCHAR), '(00|11|22|33|44|55|66|77|88|99)$')
         THEN 'yes' ELSE 'no' END, game, medals FROM unit_results
  UNION ALL
  SELECT hall_id, 'date', CASE WHEN right(CAST(unit_no AS VARCHAR), 1) = right(CAST(date AS VARCHAR), 1)
         THEN 'yes' ELSE 'no' END, game, medals FROM unit_results
  UNION ALL
  SELECT u.hall_id, 'corner', CAST(p.place AS VARCHAR), u.game, u.medals
  FROM unit_results u JOIN place p ON p.hall_id = u.hall_id AND p.unit_no = u.unit_no
), hall AS (
  SELECT hall_id, round_even((sum(medals) + 3.0 * sum(game)) / nullif(3.0 * sum(game), 0) * 1000.0, 0) / 1000.0 AS rate
  FROM unit_results GROUP BY hall_id
), rates AS (
  SELECT hall_id, pattern, value, count(*) AS unit_days, sum(game) AS game, sum(medals) AS medals,
         round_even((sum(medals) + 3.0 * sum(game)) / nullif(3.0 * sum(game), 0) * 1000.0, 0) / 1000.0 AS medal_rate
  FROM seats GROUP BY ALL
)
SELECT r.*, medal_rate - hall.rate AS lift FROM rates r JOIN hall ON hall.hall_id = r.hall_id
