-- Existing halls plus unseen (prefecture, hall) pairs of valid inbox names with known prefectures.
WITH names AS (
  SELECT file_name, regexp_extract(file_name, '^([^_]+)_(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS p, regexp_extract(file_name, '^([^_]+)_(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 2) AS h,
    TRY_CAST(regexp_extract(file_name, '^([^_]+)_(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 3) AS DATE) AS d
  FROM (SELECT DISTINCT file_name FROM snapshot_files)
), parsed AS (
  SELECT file_name, regexp_matches(file_name, '^([^_]+)_(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$') AND d IS NOT NULL AS valid,
    CASE WHEN regexp_matches(file_name, '^([^_]+)_(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$') AND d IS NOT NULL THEN p END AS prefecture,
    CASE WHEN regexp_matches(file_name, '^([^_]+)_(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$') AND d IS NOT NULL THEN h END AS hall_name,
    CASE WHEN regexp_matches(file_name, '^([^_]+)_(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$') THEN d END AS date
  FROM names
), cand AS (
  SELECT DISTINCT n.hall_name AS name, pr.prefecture_id FROM parsed n JOIN prefectures pr ON pr.name = n.prefecture
  WHERE n.valid
), new AS (
  SELECT * FROM cand c WHERE NOT EXISTS (SELECT 1 FROM halls h WHERE h.name = c.name AND h.prefecture_id = c.prefecture_id)
)
SELECT hall_id, name, prefecture_id, false AS is_new FROM halls
UNION ALL
SELECT (SELECT coalesce(max(hall_id), 0) FROM halls) + row_number() OVER (ORDER BY prefecture_id, name),
  name, prefecture_id, true FROM new
