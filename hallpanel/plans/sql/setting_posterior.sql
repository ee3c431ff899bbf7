-- Posterior of settings 1..6 per unit-day under a uniform prior: Poisson masses of RB,
-- of all bonuses and (when the rounded grape rate is non-zero) of the grape count.
WITH spec AS (
  SELECT model_name, CAST(k AS INTEGER) AS setting,
    TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".RB_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS rb_odds,
    TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".TOTAL_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS total_odds,
    TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".GRAPE_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS grape_odds
  FROM setting_specs, (SELECT unnest(['1', '2', '3', '4', '5', '6']) AS k)
  WHERE json_extract(spec_json, '$."' || k || '"') IS NOT NULL
), base AS (
  SELECT u.hall_id, u.unit_no, u.date, m.name AS model_name, u.game, u.bb, u.rb, CAST(u.game AS DOUBLE) AS g,
    coalesce(round_even(CAST(u.game AS DOUBLE) / nullif((u.medals + 3.0 * u.game - u.bb * c.bb_pay - u.rb * c.rb_pay
      - u.game * c.replay - u.game * c.cherry_off) / 8.0, 0) * 100.0, 0) / 100.0, 0.0) AS grape_rate
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  LEFT JOIN payout_constants c ON c.model_name = m.name
), ll AS (
  SELECT b.hall_id, b.unit_no, b.date, s.setting,
    b.rb * ln(b.g / s.rb_odds) - b.g / s.rb_odds - lgamma(b.rb + 1)
    + (b.bb + b.rb) * ln(b.g / s.total_odds) - b.g / s.total_odds - lgamma(b.bb + b.rb + 1)
    + CASE WHEN b.grape_rate = 0 THEN 0.0
           WHEN round_even(b.g / b.grape_rate, 0) < 0 THEN -'inf'::DOUBLE
           ELSE round_even(b.g / b.grape_rate, 0) * ln(b.g / s.grape_odds) - b.g / s.grape_odds
                - lgamma(round_even(b.g / b.grape_rate, 0) + 1) END AS ll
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
)
SELECT b.hall_id, b.unit_no, b.date, b.model_name, coalesce(p.probs, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS probs,
  round_even((coalesce(p.probs, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0])[5] + coalesce(p.probs, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0])[6]) * 100.0, 0) / 100.0 AS p_high
FROM base b LEFT JOIN probs p ON p.hall_id = b.hall_id AND p.unit_no = b.unit_no AND p.date = b.date
