-- Row count, first and last date and distinct days of the warehouse extract, per hall.
SELECT u.hall_id, count(*) AS rows, min(u.date) AS first_date, max(u.date) AS last_date, count(DISTINCT u.date) AS days
FROM unit_results u JOIN halls h ON h.hall_id = u.hall_id JOIN machine_models m ON m.model_id = u.model_id
WHERE u.date BETWEEN DATE '2024-12-31' AND DATE '2025-06-20' AND contains(m.name, 'クラウン')
GROUP BY u.hall_id
