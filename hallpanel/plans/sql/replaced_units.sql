-- Units that carried more than one model, one row per model with its date span.
WITH s AS (
  SELECT u.hall_id, u.unit_no, u.model_id, m.name AS model_name, min(u.date) AS first_date, max(u.date) AS last_date,
         count(*) AS rows
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id GROUP BY ALL
)
SELECT hall_id, unit_no,
  CAST(row_number() OVER (PARTITION BY hall_id, unit_no ORDER BY first_date, model_name) AS INTEGER) AS seq,
  model_name, first_date, last_date, rows
FROM s QUALIFY count(*) OVER (PARTITION BY hall_id, unit_no) >= 2
