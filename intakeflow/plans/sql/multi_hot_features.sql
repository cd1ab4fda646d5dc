-- The ordered 19-column feature row with five chronic-condition flags.
SELECT sample_id, edad, peso_kg, altura_cm, intensidad_dolor, hora_envio, sexo, fumador,
       embarazo, motivo_principal, duracion_sintomas, fiebre_subjetiva,
       dificultad_respiratoria_subjetiva, tos, contacto_covid_reciente,
       coalesce(list_contains(enfermedades_cronicas, 'diabetes'), false) AS has_diabetes,
       coalesce(list_contains(enfermedades_cronicas, 'hipertension'), false) AS has_hipertension,
       coalesce(list_contains(enfermedades_cronicas, 'asma_epoc'), false) AS has_asma_epoc,
       coalesce(list_contains(enfermedades_cronicas, 'cardiopatia'), false) AS has_cardiopatia,
       coalesce(list_contains(enfermedades_cronicas, 'inmunosupresion'), false)
           AS has_inmunosupresion
FROM triage_dataset
