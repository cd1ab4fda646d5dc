-- Newest record per (task, patient) of both prediction logs, with the record count.
WITH logs AS (
    SELECT 'triage' AS task, patient_pseudo_id, prediction_id, ingested_at,
           triage_status AS status, model_version
    FROM triage_predictions
    UNION ALL
    SELECT 'disease', patient_pseudo_id, prediction_id, ingested_at, inference_status,
           model_version
    FROM disease_predictions
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY task, patient_pseudo_id
                              ORDER BY ingested_at DESC, prediction_id DESC) AS rn,
           count(*) OVER (PARTITION BY task, patient_pseudo_id) AS records
    FROM logs
)
SELECT task, patient_pseudo_id, prediction_id, ingested_at, status, model_version, records
FROM ranked WHERE rn = 1
