-- Per unit and date over 2025-05-13..2025-06-20: rolling sums and ranks on the window rows,
-- units with a row on the hall-model's newest date, oldest 6 axis dates dropped.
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
  WHERE u.hall_id IN (SELECT hall_id FROM halls) AND contains(m.name, 'クラウン') AND u.date BETWEEN DATE '2025-06-20' - INTERVAL 38 DAY AND DATE '2025-06-20'
), axis AS (
  SELECT hall_id, model_name, date, dense_rank() OVER (PARTITION BY hall_id, model_name ORDER BY date) AS idx,
         dense_rank() OVER (PARTITION BY hall_id, model_name ORDER BY date DESC) AS idx_desc
  FROM (SELECT DISTINCT hall_id, model_name, date FROM r)
), x AS (SELECT r.*, axis.idx, axis.idx_desc FROM r JOIN axis USING (hall_id, model_name, date)
), summed AS (
  SELECT *,
  CASE WHEN count(medals) OVER w3 = 3 THEN sum(medals) OVER w3 END AS sum3,
  CASE WHEN count(medals) OVER w7 = 7 THEN sum(medals) OVER w7 END AS sum7
  FROM x WINDOW
  w3 AS (PARTITION BY hall_id, area, model_name, unit_no ORDER BY idx RANGE BETWEEN 2 PRECEDING AND CURRENT ROW),
  w7 AS (PARTITION BY hall_id, area, model_name, unit_no ORDER BY idx RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
), ranked AS (
  SELECT *, CAST(CASE WHEN medals IS NULL THEN 0 ELSE rank() OVER (PARTITION BY hall_id, model_name, date ORDER BY medals ASC NULLS LAST) END AS INTEGER) AS rank_medals, CAST(CASE WHEN sum3 IS NULL THEN 0 ELSE rank() OVER (PARTITION BY hall_id, model_name, date ORDER BY sum3 ASC NULLS LAST) END AS INTEGER) AS rank_sum3, CAST(CASE WHEN sum7 IS NULL THEN 0 ELSE rank() OVER (PARTITION BY hall_id, model_name, date ORDER BY sum7 ASC NULLS LAST) END AS INTEGER) AS rank_sum7,
    CAST(CASE WHEN game IS NULL THEN 0 ELSE rank() OVER (PARTITION BY hall_id, model_name, date ORDER BY game ASC NULLS LAST) END AS INTEGER) AS rank_game
  FROM summed
), active AS (SELECT DISTINCT hall_id, model_name, unit_no FROM x WHERE idx_desc = 1
), kept AS (SELECT * FROM ranked SEMI JOIN active USING (hall_id, model_name, unit_no) WHERE idx > 6
), base AS (
  SELECT k.*, round_even((k.medals + 3.0 * k.game) / nullif(3.0 * k.game, 0) * 1000.0, 0) / 1000.0 AS medal_rate, round_even(CAST(k.game AS DOUBLE) / nullif(k.rb, 0) * 10.0, 0) / 10.0 AS rb_rate, round_even(CAST(k.game AS DOUBLE) / nullif(k.bb + k.rb, 0) * 10.0, 0) / 10.0 AS total_rate,
    coalesce(round_even(CAST(k.game AS DOUBLE) / nullif((k.medals + 3.0 * k.game - k.bb * c.bb_pay - k.rb * c.rb_pay - k.game * c.replay - k.game * c.cherry_off) / 8.0, 0) * 100.0, 0) / 100.0, 0.0) AS grape_rate
  FROM kept k LEFT JOIN payout_constants c ON c.model_name = k.model_name
), spec AS (
  SELECT model_name, CAST(k AS INTEGER) AS setting, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".BB_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS bb_odds, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".RB_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS rb_odds,
    TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".TOTAL_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS total_odds, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".GRAPE_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS grape_odds
  FROM setting_specs, (SELECT unnest(['1', '2', '3', '4', '5', '6']) AS k)
  WHERE json_extract(spec_json, '$."' || k || '"') IS NOT NULL
), ll AS (
  SELECT b.hall_id, b.unit_no, b.date, s.setting,
    b.rb * ln(b.game / s.rb_odds) - b.game / s.rb_odds - lgamma(b.rb + 1)
    + (b.bb + b.rb) * ln(b.game / s.total_odds) - b.game / s.total_odds - lgamma(b.bb + b.rb + 1)
    + CASE WHEN b.grape_rate = 0 THEN 0.0
           WHEN round_even(b.game / b.grape_rate, 0) < 0 THEN -'inf'::DOUBLE
           ELSE round_even(b.game / b.grape_rate, 0) * ln(b.game / s.grape_odds) - b.game / s.grape_odds
                - lgamma(round_even(b.game / b.grape_rate, 0) + 1) END AS ll
  FROM base b JOIN spec s ON s.model_name = b.model_name
  WHERE b.game >= 5000 AND b.bb IS NOT NULL AND b.rb IS NOT NULL
), best AS (
  SELECT *, max(ll) OVER (PARTITION BY hall_id, unit_no, date) AS best FROM ll
), norm AS (
  SELECT *, exp(ll - best) / sum(exp(ll - best)) OVER (PARTITION BY hall_id, unit_no, date) AS p FROM best
), probs AS (
  SELECT hall_id, unit_no, date,
    CASE WHEN exp(max(best)) = 0 THEN [0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
         ELSE list(round_even(p * 100.0, 0) / 100.0 ORDER BY setting) END AS probs
  FROM norm GROUP BY ALL
), post AS (
  SELECT b.hall_id, b.unit_no, b.date, coalesce(p.probs, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS probs
  FROM base b LEFT JOIN probs p USING (hall_id, unit_no, date)
)
SELECT b.hall_id, b.model_name, b.area, b.unit_no, b.date, rank_medals, rank_sum3, rank_sum7, rank_game, sum3, sum7,
  b.game, b.bb, b.rb, b.medals, coalesce(medal_rate, 0.0) AS medal_rate, coalesce(rb_rate, 0.0) AS rb_rate,
  coalesce(total_rate, 0.0) AS total_rate, grape_rate, round_even((post.probs[5] + post.probs[6]) * 100.0, 0) / 100.0 AS p_high
FROM base b JOIN post USING (hall_id, unit_no, date)
