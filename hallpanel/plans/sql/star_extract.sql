-- A hall's results with hall and model names for 2024-12-31..2025-06-20, family models.
SELECT u.hall_id, h.name AS hall_name, m.name AS model_name, u.unit_no, u.date, u.game, u.bb, u.rb, u.medals
FROM unit_results u JOIN halls h ON h.hall_id = u.hall_id JOIN machine_models m ON m.model_id = u.model_id
WHERE u.date BETWEEN DATE '2024-12-31' AND DATE '2025-06-20' AND contains(lower(m.name), 'クラウン')
ORDER BY u.hall_id, u.date DESC, u.unit_no
