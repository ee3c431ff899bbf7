-- Mean p_high (cherry on) per hall, model, unit and event date (days ending in 1 or 5)
-- from 2025-04-25 to 2025-06-20, for units on the second newest date of their hall-model.
WITH win AS (
  SELECT u.*, m.name AS model_name FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  WHERE u.hall_id IN (SELECT hall_id FROM halls) AND contains(m.name, 'クラウン')
    AND u.date BETWEEN date_trunc('month', DATE '2025-06-20') - INTERVAL 1 MONTH - INTERVAL 6 DAY AND DATE '2025-06-20'
), second AS (
  SELECT hall_id, model_name, date FROM (SELECT DISTINCT hall_id, model_name, date FROM win)
  QUALIFY dense_rank() OVER (PARTITION BY hall_id, model_name ORDER BY date DESC) = 2
), active AS (
  SELECT DISTINCT w.hall_id, w.model_name, w.unit_no FROM win w JOIN second s USING (hall_id, model_name, date)
), base AS (
  SELECT u.hall_id, u.model_name, u.unit_no, u.date, u.game, u.bb, u.rb, coalesce(round_even(CAST(u.game AS DOUBLE) / nullif((u.medals + 3.0 * u.game - u.bb * c.bb_pay - u.rb * c.rb_pay - u.game * c.replay - u.game * c.cherry_on) / 8.0, 0) * 100.0, 0) / 100.0, 0.0) AS grape_rate
  FROM win u SEMI JOIN active USING (hall_id, model_name, unit_no)
  LEFT JOIN payout_constants c ON c.model_name = u.model_name
  WHERE dayofmonth(u.date) % 10 IN (1, 5)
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
SELECT b.hall_id, b.model_name, b.unit_no, b.date, round_even(avg(post.probs[5] + post.probs[6]) * 100.0, 0) / 100.0 AS p_high
FROM base b JOIN post USING (hall_id, unit_no, date) GROUP BY ALL
