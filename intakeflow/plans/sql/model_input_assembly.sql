-- Each episode left-joined to its patient, with model defaults.
SELECT e.id, e.paciente_pseudo_id, p.pseudo_id IS NOT NULL AS has_patient,
       coalesce(p.edad, 0) AS edad, coalesce(p.sexo, 'Otro') AS sexo, p.peso_kg, p.altura_cm,
       coalesce(p.fumador, 'no') AS fumador, coalesce(p.embarazo, 'na') AS embarazo,
       coalesce(p.enfermedades_cronicas, []::VARCHAR[]) AS enfermedades_cronicas,
       e.motivo AS motivo_principal, e.duracion_sintomas, e.intensidad_dolor,
       e.fiebre_subjetiva, e.dificultad_respiratoria_subjetiva, e.tos,
       e.contacto_covid_reciente, coalesce(e.hora_envio, 0) AS hora_envio
FROM episodes e
LEFT JOIN patients p ON p.pseudo_id = e.paciente_pseudo_id
