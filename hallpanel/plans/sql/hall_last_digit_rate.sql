-- Medal rate per hall and last digit of the day of month, flagging the hall's best digit.
WITH d AS (
  SELECT hall_id, dayofmonth(date) % 10 AS last_digit, count(DISTINCT date) AS days, sum(game) AS game,
         sum(medals) AS medals,
         round_even((CAST(sum(medals) AS DOUBLE) + 3.0 * sum(game)) / nullif(3.0 * sum(game), 0) * 1000.0, 0) / 1000.0
           AS medal_rate
  FROM unit_results GROUP BY ALL
)
SELECT d.*, medal_rate IS NOT NULL AND last_digit = first_value(last_digit) OVER (
         PARTITION BY hall_id ORDER BY medal_rate DESC NULLS LAST, last_digit) AS is_best
FROM d
