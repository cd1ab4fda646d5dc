-- Stored urgency target against the rule label, all nine cells.
WITH labels(label, idx) AS (VALUES ('Alta', 0), ('Media', 1), ('Baja', 2)),
predicted AS (
    SELECT target,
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
      END AS predicted
    FROM triage_dataset
), counts AS (SELECT target, predicted, count(*) AS n FROM predicted GROUP BY 1, 2)
SELECT a.label AS actual, p.label AS predicted, a.idx AS actual_index,
       p.idx AS predicted_index, coalesce(c.n, 0) AS rows
FROM labels a CROSS JOIN labels p
LEFT JOIN counts c ON c.target = a.label AND c.predicted = p.label
