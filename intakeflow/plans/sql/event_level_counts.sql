-- Distinct events (by event_id) counted per level.
SELECT level, count(*) AS events
FROM (SELECT DISTINCT event_id, level FROM system_events)
GROUP BY level
