-- Times before 1900 or after 2026-07-01 plus 5 minutes, per checked column.
SELECT 'web_forms' AS table_name, 'received_at' AS column_name,
       count(received_at) AS checked,
       count(*) FILTER (WHERE received_at < TIMESTAMPTZ '1900-01-01 00:00:00+00') AS too_early,
       count(*) FILTER (WHERE received_at > TIMESTAMPTZ '2026-07-01 00:05:00+00') AS too_late
FROM web_forms
UNION ALL
SELECT 'system_events', 'timestamp', count("timestamp"),
       count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '1900-01-01 00:00:00+00'),
       count(*) FILTER (WHERE "timestamp" > TIMESTAMPTZ '2026-07-01 00:05:00+00')
FROM system_events
UNION ALL
SELECT 'episodes', 'fecha_ingreso', count(fecha_ingreso),
       count(*) FILTER (WHERE fecha_ingreso < TIMESTAMPTZ '1900-01-01 00:00:00+00'),
       count(*) FILTER (WHERE fecha_ingreso > TIMESTAMPTZ '2026-07-01 00:05:00+00')
FROM episodes
