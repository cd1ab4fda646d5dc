-- Urgency by the ordered triage rules, first match wins.
SELECT sample_id,
  CASE
    WHEN (motivo_principal = 'sintomas_neurologicos' AND intensidad_dolor >= 7)
      OR (motivo_principal = 'dolor_toracico'
          AND (edad >= 50 OR list_contains(enfermedades_cronicas, 'cardiopatia')
               OR intensidad_dolor >= 8))
      OR dificultad_respiratoria_subjetiva = 'grave'
      OR (fiebre_subjetiva = 'alta'
          AND (edad >= 65 OR list_contains(enfermedades_cronicas, 'inmunosupresion')))
      OR (motivo_principal = 'traumatismo' AND intensidad_dolor >= 8)
      THEN 'Alta'
    WHEN fiebre_subjetiva = 'alta'
      OR dificultad_respiratoria_subjetiva IN ('leve', 'moderada')
      OR intensidad_dolor >= 7
      OR (motivo_principal = 'dolor_abdominal' AND intensidad_dolor >= 6)
      OR (contacto_covid_reciente = 'si' AND (fiebre_subjetiva <> 'no' OR tos <> 'no'))
      OR (edad >= 65 AND (intensidad_dolor > 0 OR fiebre_subjetiva <> 'no'
                          OR dificultad_respiratoria_subjetiva <> 'no' OR tos <> 'no'))
      OR (len(enfermedades_cronicas) > 0
          AND NOT (len(enfermedades_cronicas) = 1 AND enfermedades_cronicas[1] = 'ninguna')
          AND (intensidad_dolor > 0 OR fiebre_subjetiva <> 'no'))
      THEN 'Media'
    ELSE 'Baja'
  END AS triage_label
FROM triage_dataset
