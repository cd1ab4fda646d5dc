-- Prediction records with no known episode or patient; stale when 24 hours old.
WITH logs AS (
    SELECT 'triage' AS task, prediction_id, patient_pseudo_id, admission_id, ingested_at
    FROM triage_predictions
    UNION ALL
    SELECT 'disease', prediction_id, patient_pseudo_id, admission_id, ingested_at
    FROM disease_predictions
), classified AS (
    SELECT l.*,
           CASE WHEN l.admission_id IS NOT NULL
                     AND l.admission_id NOT IN (SELECT id FROM episodes) THEN 'no_episode'
                WHEN l.patient_pseudo_id NOT IN (SELECT pseudo_id FROM patients) THEN 'no_patient'
           END AS reason
    FROM logs l
)
SELECT task, prediction_id, reason,
       ingested_at < (SELECT max(ingested_at) FROM logs) - INTERVAL 24 HOURS AS stale
FROM classified
WHERE reason IS NOT NULL
