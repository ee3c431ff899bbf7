-- Units with a row on the newest date of their hall and model.
WITH r AS (SELECT u.hall_id, m.name AS model_name, u.unit_no, u.date
           FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id),
newest AS (SELECT hall_id, model_name, max(date) AS target_date FROM r GROUP BY ALL)
SELECT DISTINCT r.hall_id, r.model_name, r.unit_no, n.target_date
FROM r JOIN newest n ON n.hall_id = r.hall_id AND n.model_name = r.model_name AND n.target_date = r.date
