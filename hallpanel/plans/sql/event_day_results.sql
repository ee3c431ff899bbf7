-- Result rows on days of the month ending in 1 or 5, with model name and day.
SELECT u.hall_id, m.name AS model_name, u.unit_no, u.date, dayofmonth(u.date) AS day, u.game, u.bb, u.rb, u.medals
FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
WHERE u.hall_id IN (SELECT hall_id FROM halls) AND dayofmonth(u.date) % 10 IN (1, 5)
