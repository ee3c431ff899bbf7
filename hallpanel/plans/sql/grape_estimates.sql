-- Hidden grape wins and games per grape under both cherry assumptions.
WITH r AS (
  SELECT u.hall_id, u.unit_no, u.date, m.name AS model_name, CAST(u.game AS DOUBLE) AS g,
    (u.medals + 3.0 * u.game - u.bb * c.bb_pay - u.rb * c.rb_pay - u.game * c.replay - u.game * c.cherry_off) / 8.0 AS hits_off,
    (u.medals + 3.0 * u.game - u.bb * c.bb_pay - u.rb * c.rb_pay - u.game * c.replay - u.game * c.cherry_on) / 8.0 AS hits_on
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id JOIN payout_constants c ON c.model_name = m.name
)
SELECT hall_id, unit_no, date, model_name,
  hits_off, round_even(g / nullif(hits_off, 0) * 100.0, 0) / 100.0 AS grape_rate_off,
  hits_on, round_even(g / nullif(hits_on, 0) * 100.0, 0) / 100.0 AS grape_rate_on
FROM r
