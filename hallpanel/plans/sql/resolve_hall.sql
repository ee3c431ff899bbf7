-- hall_id and status of each inbox file name by exact (prefecture, hall name) match.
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
)
SELECT n.file_name, n.prefecture, n.hall_name, h.hall_id,
  CASE WHEN NOT n.valid THEN 'bad_name' WHEN pr.prefecture_id IS NULL THEN 'unknown_prefecture'
       WHEN h.hall_id IS NULL THEN 'unknown_hall' ELSE 'ok' END AS status
FROM parsed n LEFT JOIN prefectures pr ON pr.name = n.prefecture
LEFT JOIN halls h ON h.name = n.hall_name AND h.prefecture_id = pr.prefecture_id
