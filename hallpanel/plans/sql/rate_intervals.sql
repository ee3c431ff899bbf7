-- Per unit over all days: normal 90% intervals of each setting's bonus probability at the
-- unit's total games (z = 1.6448536269514715), beside its observed rate.
WITH spec AS (
  SELECT model_name, CAST(k AS INTEGER) AS setting, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".BB_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS bb_odds, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".RB_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS rb_odds,
    TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".TOTAL_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS total_odds, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".GRAPE_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS grape_odds
  FROM setting_specs, (SELECT unnest(['1', '2', '3', '4', '5', '6']) AS k)
  WHERE json_extract(spec_json, '$."' || k || '"') IS NOT NULL
), g AS (
  SELECT u.hall_id, m.name AS model_name, u.unit_no, sum(u.game) AS games, sum(u.bb) AS bb, sum(u.rb) AS rb
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  GROUP BY ALL HAVING sum(u.game) <> 0
), k AS (
  SELECT g.hall_id, g.model_name, g.unit_no, kind.kind, s.setting, g.games,
    CASE kind.kind WHEN 'bb' THEN g.bb WHEN 'rb' THEN g.rb ELSE g.bb + g.rb END AS cnt,
    1.0 / CASE kind.kind WHEN 'bb' THEN s.bb_odds WHEN 'rb' THEN s.rb_odds ELSE s.total_odds END AS p
  FROM g JOIN spec s ON s.model_name = g.model_name, (SELECT unnest(['bb', 'rb', 'total']) AS kind) kind
), b AS (
  SELECT *, p - 1.6448536269514715 * sqrt(p * (1 - p) / games) AS low_p, p + 1.6448536269514715 * sqrt(p * (1 - p) / games) AS high_p FROM k
)
SELECT hall_id, model_name, unit_no, kind, setting, games, CAST(games AS DOUBLE) / nullif(cnt, 0) AS observed_odds,
  low_p, high_p, CASE WHEN high_p > 0 THEN 1.0 / high_p END AS low_odds,
  CASE WHEN low_p > 0 THEN 1.0 / low_p END AS high_odds,
  low_p <= CAST(cnt AS DOUBLE) / games AND CAST(cnt AS DOUBLE) / games <= high_p AS inside
FROM b
