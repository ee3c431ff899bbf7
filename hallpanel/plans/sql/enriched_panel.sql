-- Each result row with rates (0 where undefined), calendar parts, area and p_high.
WITH rules AS (
  SELECT hall_id, unnest(range(1, len(rules) + 1)) AS rule_order, unnest(rules) AS x FROM area_maps
), unit_area AS (
  SELECT u.hall_id, u.unit_no, arg_min(x.area, rule_order) AS area
  FROM (SELECT DISTINCT hall_id, unit_no FROM unit_results) u
  JOIN rules ON rules.hall_id = u.hall_id AND x.start <= u.unit_no AND u.unit_no <= x."end"
  GROUP BY ALL
), base AS (
  SELECT u.hall_id, m.name AS model_name, u.unit_no, u.date, u.game, u.bb, u.rb, u.medals,
    coalesce(round_even(CAST(u.game AS DOUBLE) / nullif(u.bb, 0) * 10.0, 0) / 10.0, 0.0) AS bb_rate, coalesce(round_even(CAST(u.game AS DOUBLE) / nullif(u.rb, 0) * 10.0, 0) / 10.0, 0.0) AS rb_rate,
    coalesce(round_even(CAST(u.game AS DOUBLE) / nullif(u.bb + u.rb, 0) * 10.0, 0) / 10.0, 0.0) AS total_rate, coalesce(round_even((u.medals + 3.0 * u.game) / nullif(3.0 * u.game, 0) * 1000.0, 0) / 1000.0, 0.0) AS medal_rate,
    coalesce(round_even(CAST(u.game AS DOUBLE) / nullif((u.medals + 3.0 * u.game - u.bb * c.bb_pay - u.rb * c.rb_pay - u.game * c.replay - u.game * c.cherry_off) / 8.0, 0) * 100.0, 0) / 100.0, 0.0) AS grape_rate
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  LEFT JOIN payout_constants c ON c.model_name = m.name
  WHERE u.hall_id IN (SELECT hall_id FROM halls)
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
SELECT b.*, strftime(b.date, '%Y-%m') AS month, dayofmonth(b.date) AS day, isodow(b.date) - 1 AS weekday,
  year(b.date) AS year, CAST(dayofmonth(b.date) % 10 AS VARCHAR) AS last_digit,
  right(CAST(b.unit_no AS VARCHAR), 1) AS unit_last, coalesce(a.area, 'other') AS area, round_even((post.probs[5] + post.probs[6]) * 100.0, 0) / 100.0 AS p_high
FROM base b JOIN post USING (hall_id, unit_no, date)
LEFT JOIN unit_area a ON a.hall_id = b.hall_id AND a.unit_no = b.unit_no
