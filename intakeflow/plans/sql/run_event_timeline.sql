-- Per run: event names in time order, count, first/last time, finished, failed.
WITH e AS (
    SELECT DISTINCT * FROM system_events
    WHERE correlation_id IS NOT NULL AND correlation_id <> '-'
)
SELECT correlation_id,
       list(event ORDER BY "timestamp", event_id) AS events,
       count(*) AS event_count,
       min("timestamp") AS first_at,
       max("timestamp") AS last_at,
       coalesce(bool_or(coalesce(event IN ('pipeline.run.end', 'pipeline.online.end',
                                           'pipeline.online.rejected'), false)), false) AS finished,
       coalesce(bool_or(level = 'error'), false) AS failed
FROM e
GROUP BY correlation_id
