-- One row per run: file, start, last terminal event, status, validation counts.
WITH e AS (
    SELECT DISTINCT * FROM system_events
    WHERE correlation_id IS NOT NULL AND correlation_id <> '-'
)
SELECT correlation_id,
       arg_max(json_extract_string(payload, '$.file'), ("timestamp", event_id))
           FILTER (WHERE event = 'pipeline.run.start') AS file,
       min("timestamp") AS started_at,
       max("timestamp") FILTER (WHERE event IN ('pipeline.run.end', 'pipeline.online.end',
                                                'pipeline.online.rejected')) AS ended_at,
       CASE WHEN coalesce(bool_or(level = 'error'), false) THEN 'failed'
            WHEN max("timestamp") FILTER (WHERE event IN ('pipeline.run.end',
                 'pipeline.online.end', 'pipeline.online.rejected')) IS NOT NULL THEN 'finished'
            ELSE 'running' END AS status,
       arg_max(TRY_CAST(json_extract(payload, '$.valid') AS BIGINT), ("timestamp", event_id))
           FILTER (WHERE event = 'pipeline.validation.done') AS valid,
       arg_max(TRY_CAST(json_extract(payload, '$.rejected') AS BIGINT), ("timestamp", event_id))
           FILTER (WHERE event = 'pipeline.validation.done') AS rejected,
       (epoch_us(max("timestamp") FILTER (WHERE event IN ('pipeline.run.end',
                 'pipeline.online.end', 'pipeline.online.rejected')))
         - epoch_us(min("timestamp"))) / 1000000.0 AS duration_seconds
FROM e
GROUP BY correlation_id
