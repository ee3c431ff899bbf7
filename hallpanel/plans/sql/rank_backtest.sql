-- Next-day medals by sort position of the previous 7 calendar days' medals, per hall-model.
WITH r AS (
  SELECT u.hall_id, m.name AS model_name, u.unit_no, u.date, u.medals
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  WHERE contains(m.name, 'クラウン') AND u.date <= DATE '2025-06-20'
), targets AS (
  SELECT hall_id, model_name, date FROM (SELECT DISTINCT hall_id, model_name, date FROM r)
  QUALIFY dense_rank() OVER (PARTITION BY hall_id, model_name ORDER BY date DESC) <= 29
), scored AS (
  SELECT t.hall_id, t.model_name, t.date, r.unit_no, r.medals,
    coalesce((SELECT sum(p.medals) FROM r p WHERE p.hall_id = r.hall_id AND p.model_name = r.model_name
              AND p.unit_no = r.unit_no AND p.date BETWEEN r.date - INTERVAL 7 DAY AND r.date - INTERVAL 1 DAY), 0) AS lookback
  FROM targets t JOIN r ON r.hall_id = t.hall_id AND r.model_name = t.model_name AND r.date = t.date
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY hall_id, model_name, date ORDER BY lookback, unit_no) AS position FROM scored
)
SELECT hall_id, model_name, CAST(position AS INTEGER) AS position, count(*) AS days, sum(medals) AS medals
FROM placed GROUP BY ALL
