-- Expected count, sigma and the +-2 sigma band per unit-day, setting and bonus kind.
WITH spec AS (
  SELECT model_name, CAST(k AS INTEGER) AS setting, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".BB_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS bb_odds, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".RB_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS rb_odds,
    TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".TOTAL_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS total_odds, TRY_CAST(regexp_extract(json_extract_string(spec_json, '$."' || k || '".GRAPE_RATE'), '^\s*1\s*/\s*([0-9]+(\.[0-9]*)?)\s*$', 1) AS DOUBLE) AS grape_odds
  FROM setting_specs, (SELECT unnest(['1', '2', '3', '4', '5', '6']) AS k)
  WHERE json_extract(spec_json, '$."' || k || '"') IS NOT NULL
), k AS (
  SELECT u.hall_id, u.unit_no, u.date, s.setting, kind.kind,
    CASE kind.kind WHEN 'bb' THEN u.bb WHEN 'rb' THEN u.rb ELSE u.bb + u.rb END AS observed,
    CAST(u.game AS DOUBLE) AS n,
    1.0 / CASE kind.kind WHEN 'bb' THEN s.bb_odds WHEN 'rb' THEN s.rb_odds ELSE s.total_odds END AS p
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id JOIN spec s ON s.model_name = m.name,
    (SELECT unnest(['bb', 'rb', 'total']) AS kind) kind
  WHERE u.game > 0
), b AS (
  SELECT *, n * p AS expected, sqrt(n * p * (1 - p)) AS sigma FROM k
), c AS (SELECT *, expected - 2.0 * sigma AS low, expected + 2.0 * sigma AS high FROM b)
SELECT hall_id, unit_no, date, setting, kind, observed, expected, sigma, low, high,
  CASE WHEN high > 0 THEN n / high END AS low_odds, CASE WHEN low > 0 THEN n / low END AS high_odds,
  low <= observed AND observed <= high AS inside
FROM c
