-- Pipeline events whose message contains 'rechaz', in March 2026 (UTC).
SELECT DISTINCT event_id, "timestamp", event, level, correlation_id, message
FROM system_events
WHERE service = 'pipeline'
  AND contains(message, 'rechaz')
  AND "timestamp" >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2026-04-01 00:00:00+00'
