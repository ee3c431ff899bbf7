-- Floor-smoothed posterior: absolute Poisson masses plus 1e-10, grape factor always
-- (default constants for models without their own), unrounded probabilities.
WITH spec AS (
  SELECT model_name, CAST(k AS INTEGER) AS setting, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".BB_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS bb_odds, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".RB_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS rb_odds,
    TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".TOTAL_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS total_odds, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".GRAPE_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS grape_odds
  FROM setting_specs, (SELECT unnest(['1', '2', '3', '4', '5', '6']) AS k)
  WHERE json_extract(spec_json, '$."' || k || '"') IS NOT NULL
), base AS (
  SELECT u.hall_id, u.unit_no, u.date, m.name AS model_name, u.game, u.bb, u.rb,
    (u.medals + 3.0 * u.game - u.bb * coalesce(c.bb_pay, 240.0) - u.rb * coalesce(c.rb_pay, 95.0) - u.game * coalesce(c.replay, 0.4) - u.game * coalesce(c.cherry_off, 0.06)) / 8.0 AS hits, round_even(CAST(u.game AS DOUBLE) / nullif(round_even(CAST(u.game AS DOUBLE) / nullif((u.medals + 3.0 * u.game - u.bb * coalesce(c.bb_pay, 240.0) - u.rb * coalesce(c.rb_pay, 95.0) - u.game * coalesce(c.replay, 0.4) - u.game * coalesce(c.cherry_off, 0.06)) / 8.0, 0) * 100.0, 0) / 100.0, 0), 0) AS k
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  LEFT JOIN payout_constants c ON c.model_name = m.name
), l AS (
  SELECT b.hall_id, b.unit_no, b.date, s.setting,
    exp(b.rb * ln(b.game / s.rb_odds) - b.game / s.rb_odds - lgamma(b.rb + 1)
      + (b.bb + b.rb) * ln(b.game / s.total_odds) - b.game / s.total_odds - lgamma(b.bb + b.rb + 1)
      + CASE WHEN b.hits IS NULL THEN NULL
             WHEN b.hits = 0 OR b.k IS NULL THEN 0.0
             WHEN b.k < 0 THEN -'inf'::DOUBLE
             ELSE b.k * ln(b.game / s.grape_odds) - b.game / s.grape_odds - lgamma(b.k + 1) END) + 1e-10 AS l
  FROM base b JOIN spec s ON s.model_name = b.model_name
  WHERE b.game >= 5000
), probs AS (
  SELECT hall_id, unit_no, date, list(l / total ORDER BY setting) AS probs
  FROM (SELECT *, sum(l) OVER (PARTITION BY hall_id, unit_no, date) AS total FROM l) GROUP BY ALL
)
SELECT b.hall_id, b.unit_no, b.date, b.model_name,
  CASE WHEN b.game IS NULL THEN NULL ELSE coalesce(p.probs, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) END AS probs,
  CASE WHEN b.game IS NULL THEN NULL
       ELSE round_even((coalesce(p.probs, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0])[5] + coalesce(p.probs, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0])[6]) * 100.0, 0) / 100.0 END AS p_high
FROM base b LEFT JOIN probs p USING (hall_id, unit_no, date)
