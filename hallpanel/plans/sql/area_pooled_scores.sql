-- Units and the pooled bank per (hall, area, model, date) from 2024-06-25 to 2024-07-10,
-- each scored on its own sums with the smoothed posterior.
WITH rules AS (
  SELECT hall_id, unnest(range(1, len(rules) + 1)) AS rule_order, unnest(rules) AS x FROM area_maps
), unit_area AS (
  SELECT u.hall_id, u.unit_no, arg_min(x.area, rule_order) AS area
  FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
  JOIN rules ON rules.hall_id = u.hall_id AND x.start <= u.unit_no AND u.unit_no <= x."end"
  GROUP BY ALL
), spec AS (
  SELECT model_name, CAST(k AS INTEGER) AS setting, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".BB_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS bb_odds, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".RB_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS rb_odds,
    TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".TOTAL_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS total_odds, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".GRAPE_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS grape_odds
  FROM setting_specs, (SELECT unnest(['1', '2', '3', '4', '5', '6']) AS k)
  WHERE json_extract(spec_json, '$."' || k || '"') IS NOT NULL
), r AS (
  SELECT u.hall_id, coalesce(a.area, 'other') AS area, m.name AS model_name, u.date, u.unit_no,
         u.game, u.medals, u.bb, u.rb
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  LEFT JOIN unit_area a ON a.hall_id = u.hall_id AND a.unit_no = u.unit_no
  WHERE u.hall_id IN (SELECT hall_id FROM halls) AND contains(m.name, 'クラウン')
    AND u.date BETWEEN DATE '2025-06-20' - INTERVAL 360 DAY AND DATE '2025-06-20' - INTERVAL 345 DAY
), pooled AS (
  SELECT hall_id, area, model_name, date, unit_no, grouping(unit_no) = 1 AS is_pool,
         sum(game) AS game, sum(medals) AS medals, sum(bb) AS bb, sum(rb) AS rb
  FROM r GROUP BY GROUPING SETS ((hall_id, area, model_name, date, unit_no), (hall_id, area, model_name, date))
), scored AS (
  SELECT p.*, round_even(CAST(p.game AS DOUBLE) / nullif(p.bb, 0) * 10.0, 0) / 10.0 AS bb_rate, round_even(CAST(p.game AS DOUBLE) / nullif(p.rb, 0) * 10.0, 0) / 10.0 AS rb_rate, round_even(CAST(p.game AS DOUBLE) / nullif(p.bb + p.rb, 0) * 10.0, 0) / 10.0 AS total_rate,
    round_even((p.medals + 3.0 * p.game) / nullif(3.0 * p.game, 0) * 1000.0, 0) / 1000.0 AS medal_rate, round_even(CAST(p.game AS DOUBLE) / nullif((p.medals + 3.0 * p.game - p.bb * coalesce(c.bb_pay, 240.0) - p.rb * coalesce(c.rb_pay, 95.0) - p.game * coalesce(c.replay, 0.4) - p.game * coalesce(c.cherry_off, 0.06)) / 8.0, 0) * 100.0, 0) / 100.0 AS grape_rate, (p.medals + 3.0 * p.game - p.bb * coalesce(c.bb_pay, 240.0) - p.rb * coalesce(c.rb_pay, 95.0) - p.game * coalesce(c.replay, 0.4) - p.game * coalesce(c.cherry_off, 0.06)) / 8.0 AS hits,
    round_even(CAST(p.game AS DOUBLE) / nullif(round_even(CAST(p.game AS DOUBLE) / nullif((p.medals + 3.0 * p.game - p.bb * coalesce(c.bb_pay, 240.0) - p.rb * coalesce(c.rb_pay, 95.0) - p.game * coalesce(c.replay, 0.4) - p.game * coalesce(c.cherry_off, 0.06)) / 8.0, 0) * 100.0, 0) / 100.0, 0), 0) AS k
  FROM pooled p LEFT JOIN payout_constants c ON c.model_name = p.model_name
), l AS (
  SELECT b.hall_id, b.area, b.model_name, b.date, b.unit_no, b.is_pool, s.setting,
    exp(b.rb * ln(b.game / s.rb_odds) - b.game / s.rb_odds - lgamma(b.rb + 1)
      + (b.bb + b.rb) * ln(b.game / s.total_odds) - b.game / s.total_odds - lgamma(b.bb + b.rb + 1)
      + CASE WHEN b.hits IS NULL THEN NULL
             WHEN b.hits = 0 OR b.k IS NULL THEN 0.0
             WHEN b.k < 0 THEN -'inf'::DOUBLE
             ELSE b.k * ln(b.game / s.grape_odds) - b.game / s.grape_odds - lgamma(b.k + 1) END) + 1e-10 AS l
  FROM scored b JOIN spec s ON s.model_name = b.model_name WHERE b.game >= 5000
), ph AS (
  SELECT hall_id, area, model_name, date, unit_no, is_pool,
    round_even(sum(l) FILTER (WHERE setting IN (5, 6)) / sum(l) * 100.0, 0) / 100.0 AS p_high
  FROM l GROUP BY ALL
)
SELECT s.hall_id, s.area, s.model_name, s.date, s.unit_no, s.is_pool, s.game, s.medals, s.bb, s.rb, s.bb_rate,
  s.rb_rate, s.total_rate, s.medal_rate, s.grape_rate, CASE WHEN s.game IS NOT NULL AND ph.hall_id IS NULL THEN 0.0 ELSE ph.p_high END AS p_high
FROM scored s LEFT JOIN ph ON ph.hall_id = s.hall_id AND ph.area = s.area AND ph.model_name = s.model_name
  AND ph.date = s.date AND ph.is_pool = s.is_pool AND ph.unit_no IS NOT DISTINCT FROM s.unit_no
