-- Episodes whose latest triage record is missing, pending, or from another model.
WITH ranked AS (
    SELECT admission_id, triage_status, model_version,
           row_number() OVER (PARTITION BY admission_id
                              ORDER BY ingested_at DESC, prediction_id DESC) AS rn
    FROM triage_predictions
    WHERE admission_id IS NOT NULL
), latest AS (SELECT * FROM ranked WHERE rn = 1),
classified AS (
    SELECT e.id, e.paciente_pseudo_id,
           CASE WHEN l.admission_id IS NULL THEN 'missing'
                WHEN l.triage_status = 'pending_triage' THEN 'pending'
                WHEN l.model_version IS DISTINCT FROM 'tri-20260521-0c4d8e19' THEN 'stale_model'
           END AS reason
    FROM episodes e LEFT JOIN latest l ON l.admission_id = e.id
)
SELECT id, paciente_pseudo_id, reason FROM classified WHERE reason IS NOT NULL
