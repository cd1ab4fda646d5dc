-- Patient keys named by episodes: whether they exist, and the patient table size.
SELECT k.pseudo_id,
       p.pseudo_id IS NOT NULL AS "exists",
       (SELECT count(*) FROM patients) AS patient_count
FROM (SELECT DISTINCT paciente_pseudo_id AS pseudo_id FROM episodes) k
LEFT JOIN (SELECT DISTINCT pseudo_id FROM patients) p ON p.pseudo_id = k.pseudo_id
