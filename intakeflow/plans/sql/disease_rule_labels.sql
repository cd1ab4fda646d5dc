-- Suspected condition by the eleven ordered rules, first match wins.
SELECT sample_id,
  CASE
    WHEN motivo_principal = 'dolor_toracico'
         AND (edad >= 50 OR list_contains(enfermedades_cronicas, 'cardiopatia')
              OR intensidad_dolor >= 7) THEN 'cardiopatia_aguda_sospecha'
    WHEN motivo_principal = 'sintomas_neurologicos'
         AND (intensidad_dolor >= 7 OR edad >= 65) THEN 'ictus_sospecha'
    WHEN motivo_principal = 'sintomas_neurologicos' THEN 'cefalea_migrana'
    WHEN motivo_principal = 'dificultad_respiratoria'
         AND list_contains(enfermedades_cronicas, 'asma_epoc') THEN 'asma_epoc_exacerbacion'
    WHEN contacto_covid_reciente = 'si'
         AND (fiebre_subjetiva <> 'no' OR tos <> 'no'
              OR motivo_principal = 'dificultad_respiratoria') THEN 'covid_sospecha'
    WHEN motivo_principal IN ('dificultad_respiratoria', 'fiebre')
         AND fiebre_subjetiva = 'alta' AND tos = 'con_flema' THEN 'neumonia_sospecha'
    WHEN motivo_principal = 'dolor_abdominal' AND intensidad_dolor >= 7
         AND duracion_sintomas IN ('<24h', '1-3d') THEN 'apendicitis_sospecha'
    WHEN motivo_principal = 'dolor_abdominal' THEN 'gastroenteritis'
    WHEN motivo_principal = 'traumatismo' THEN 'traumatismo'
    WHEN motivo_principal = 'fiebre'
         OR (motivo_principal = 'otro' AND tos <> 'no' AND fiebre_subjetiva <> 'no')
         THEN 'gripe_resfriado'
    ELSE 'inespecifico'
  END AS disease_label
FROM triage_dataset
