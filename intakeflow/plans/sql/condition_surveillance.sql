-- Weekly cases of each suspected condition against the mean and deviation of the eight weeks before.
WITH newest AS (
  SELECT admission_id, arg_max(scores, (ingested_at, prediction_id)) AS s
  FROM disease_predictions WHERE scores IS NOT NULL GROUP BY admission_id
), entries AS (
  SELECT admission_id, unnest(map_entries(s)) AS e FROM newest
), tops AS (
  SELECT admission_id, arg_min(e.key, (-e.value, e.key)) AS condition FROM entries GROUP BY admission_id
), cases AS (
  SELECT condition, date_trunc('week', e.fecha_ingreso AT TIME ZONE 'Europe/Madrid')::DATE AS week_start, count(*) AS n
  FROM tops t JOIN episodes e ON e.id = t.admission_id GROUP BY ALL
), weeks AS (
  SELECT unnest(range(min(week_start), max(week_start) + INTERVAL 7 DAY, INTERVAL 7 DAY))::DATE AS week_start FROM cases
), filled AS (
  SELECT condition, week_start, coalesce(n, 0) AS cases, row_number() OVER w AS nth,
    avg(coalesce(n, 0)) OVER before AS mean, stddev_samp(coalesce(n, 0)) OVER before AS sd
  FROM (SELECT DISTINCT condition FROM cases) CROSS JOIN weeks LEFT JOIN cases USING (condition, week_start)
  WINDOW w AS (PARTITION BY condition ORDER BY week_start),
    before AS (PARTITION BY condition ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT condition, week_start, cases, CASE WHEN nth > 8 THEN mean END AS baseline_mean, CASE WHEN nth > 8 THEN sd END AS baseline_sd,
  nth > 8 AND cases - (mean + 2 * sd) > 1e-9 AS alert
FROM filled
