-- Population stability index of every scored form field per month, against the training data.
WITH scored AS (
  SELECT date_trunc('month', ingested_at)::DATE AS month, unnest([
    ('edad', floor(ficha_snapshot.edad / 10)::VARCHAR),
    ('sexo', ficha_snapshot.sexo::VARCHAR),
    ('motivo_principal', ficha_snapshot.motivo_principal::VARCHAR),
    ('duracion_sintomas', ficha_snapshot.duracion_sintomas::VARCHAR),
    ('intensidad_dolor', ficha_snapshot.intensidad_dolor::VARCHAR),
    ('fiebre_subjetiva', ficha_snapshot.fiebre_subjetiva::VARCHAR),
    ('dificultad_respiratoria_subjetiva', ficha_snapshot.dificultad_respiratoria_subjetiva::VARCHAR),
    ('tos', ficha_snapshot.tos::VARCHAR),
    ('contacto_covid_reciente', ficha_snapshot.contacto_covid_reciente::VARCHAR),
    ('hora_envio', ficha_snapshot.hora_envio::VARCHAR),
    ('enfermedades_cronicas', coalesce(array_to_string(list_sort(list_distinct(list_filter(ficha_snapshot.enfermedades_cronicas, lambda c: c <> 'ninguna'))), '|'), ''))]) AS x
  FROM triage_predictions
), trained AS (
  SELECT unnest([
    ('edad', floor(edad / 10)::VARCHAR),
    ('sexo', sexo::VARCHAR),
    ('motivo_principal', motivo_principal::VARCHAR),
    ('duracion_sintomas', duracion_sintomas::VARCHAR),
    ('intensidad_dolor', intensidad_dolor::VARCHAR),
    ('fiebre_subjetiva', fiebre_subjetiva::VARCHAR),
    ('dificultad_respiratoria_subjetiva', dificultad_respiratoria_subjetiva::VARCHAR),
    ('tos', tos::VARCHAR),
    ('contacto_covid_reciente', contacto_covid_reciente::VARCHAR),
    ('hora_envio', hora_envio::VARCHAR),
    ('enfermedades_cronicas', coalesce(array_to_string(list_sort(list_distinct(list_filter(enfermedades_cronicas, lambda c: c <> 'ninguna'))), '|'), ''))]) AS x
  FROM triage_dataset
), b AS (
  SELECT x[1] AS field, x[2] AS value, count(*) / sum(count(*)) OVER (PARTITION BY x[1]) AS b FROM trained GROUP BY x
), a AS (
  SELECT month, x[1] AS field, x[2] AS value, count(*) AS n FROM scored GROUP BY month, x
), months AS (
  SELECT month, field, sum(n) AS records FROM a GROUP BY month, field
), occurring AS (
  SELECT month, field, value FROM a UNION SELECT month, field, value FROM months JOIN b USING (field)
), shares AS (
  SELECT o.month, o.field, m.records, coalesce(a.n, 0) AS n, b.b IS NULL AS unseen,
    greatest(coalesce(a.n, 0) / m.records, 0.0001) AS p, greatest(coalesce(b.b, 0), 0.0001) AS q
  FROM occurring o JOIN months m USING (month, field)
  LEFT JOIN a ON a.month = o.month AND a.field = o.field AND a.value IS NOT DISTINCT FROM o.value
  LEFT JOIN b ON b.field = o.field AND b.value IS NOT DISTINCT FROM o.value
)
SELECT month, field, any_value(records)::BIGINT AS records, sum(CASE WHEN unseen THEN n ELSE 0 END)::BIGINT AS unseen,
  sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY month, field
