-- The model-by-day report pivoted to one row per hall and model plus the hall's total row.
WITH r AS (
  SELECT u.hall_id, m.name AS model_name, dayofmonth(u.date) AS day,
         CAST(u.game AS DOUBLE) AS game, CAST(u.medals AS DOUBLE) AS medals
  FROM unit_results u JOIN machine_models m ON m.model_id = u.model_id
  WHERE u.hall_id IN (SELECT hall_id FROM halls) AND contains(m.name, 'クラウン')
    AND u.date BETWEEN last_day(DATE '2025-06-20' - INTERVAL 6 MONTH) AND DATE '2025-06-20'
), longform AS (
  SELECT hall_id, model_name, day, grouping(model_name) = 1 AS is_total_row, grouping(day) = 1 AS is_total_col,
         round_even((sum(medals) + 3.0 * sum(game)) / nullif(3.0 * sum(game), 0) * 1000.0, 0) / 1000.0 AS medal_rate
  FROM r GROUP BY GROUPING SETS ((hall_id, model_name, day), (hall_id, model_name), (hall_id, day), (hall_id))
)
SELECT hall_id, model_name, is_total_row,
  max(CASE WHEN NOT is_total_col AND day = 1 THEN medal_rate END) AS day_1,
  max(CASE WHEN NOT is_total_col AND day = 2 THEN medal_rate END) AS day_2,
  max(CASE WHEN NOT is_total_col AND day = 3 THEN medal_rate END) AS day_3,
  max(CASE WHEN NOT is_total_col AND day = 4 THEN medal_rate END) AS day_4,
  max(CASE WHEN NOT is_total_col AND day = 5 THEN medal_rate END) AS day_5,
  max(CASE WHEN NOT is_total_col AND day = 6 THEN medal_rate END) AS day_6,
  max(CASE WHEN NOT is_total_col AND day = 7 THEN medal_rate END) AS day_7,
  max(CASE WHEN NOT is_total_col AND day = 8 THEN medal_rate END) AS day_8,
  max(CASE WHEN NOT is_total_col AND day = 9 THEN medal_rate END) AS day_9,
  max(CASE WHEN NOT is_total_col AND day = 10 THEN medal_rate END) AS day_10,
  max(CASE WHEN NOT is_total_col AND day = 11 THEN medal_rate END) AS day_11,
  max(CASE WHEN NOT is_total_col AND day = 12 THEN medal_rate END) AS day_12,
  max(CASE WHEN NOT is_total_col AND day = 13 THEN medal_rate END) AS day_13,
  max(CASE WHEN NOT is_total_col AND day = 14 THEN medal_rate END) AS day_14,
  max(CASE WHEN NOT is_total_col AND day = 15 THEN medal_rate END) AS day_15,
  max(CASE WHEN NOT is_total_col AND day = 16 THEN medal_rate END) AS day_16,
  max(CASE WHEN NOT is_total_col AND day = 17 THEN medal_rate END) AS day_17,
  max(CASE WHEN NOT is_total_col AND day = 18 THEN medal_rate END) AS day_18,
  max(CASE WHEN NOT is_total_col AND day = 19 THEN medal_rate END) AS day_19,
  max(CASE WHEN NOT is_total_col AND day = 20 THEN medal_rate END) AS day_20,
  max(CASE WHEN NOT is_total_col AND day = 21 THEN medal_rate END) AS day_21,
  max(CASE WHEN NOT is_total_col AND day = 22 THEN medal_rate END) AS day_22,
  max(CASE WHEN NOT is_total_col AND day = 23 THEN medal_rate END) AS day_23,
  max(CASE WHEN NOT is_total_col AND day = 24 THEN medal_rate END) AS day_24,
  max(CASE WHEN NOT is_total_col AND day = 25 THEN medal_rate END) AS day_25,
  max(CASE WHEN NOT is_total_col AND day = 26 THEN medal_rate END) AS day_26,
  max(CASE WHEN NOT is_total_col AND day = 27 THEN medal_rate END) AS day_27,
  max(CASE WHEN NOT is_total_col AND day = 28 THEN medal_rate END) AS day_28,
  max(CASE WHEN NOT is_total_col AND day = 29 THEN medal_rate END) AS day_29,
  max(CASE WHEN NOT is_total_col AND day = 30 THEN medal_rate END) AS day_30,
  max(CASE WHEN NOT is_total_col AND day = 31 THEN medal_rate END) AS day_31,
  max(CASE WHEN is_total_col THEN medal_rate END) AS total
FROM longform GROUP BY hall_id, model_name, is_total_row
