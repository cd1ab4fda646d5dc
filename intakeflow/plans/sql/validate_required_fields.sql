-- missing_field:<name> for each missing required field of each distinct line.
WITH lines AS (
    SELECT DISTINCT ON (source_file, received_at, row_index) * FROM intake_forms
)
SELECT source_file, received_at, row_index,
  list_filter([
    CASE WHEN edad IS NULL OR edad IN ('', 'nan', 'NaN', 'null', 'NULL', 'None', 'NA', 'N/A', 'n/a', '<NA>')
         THEN 'missing_field:edad' END,
    CASE WHEN sexo IS NULL OR sexo IN ('', 'nan', 'NaN', 'null', 'NULL', 'None', 'NA', 'N/A', 'n/a', '<NA>')
         THEN 'missing_field:sexo' END,
    CASE WHEN motivo_principal IS NULL OR motivo_principal IN ('', 'nan', 'NaN', 'null', 'NULL', 'None', 'NA', 'N/A', 'n/a', '<NA>')
         THEN 'missing_field:motivo_principal' END,
    CASE WHEN duracion_sintomas IS NULL OR duracion_sintomas IN ('', 'nan', 'NaN', 'null', 'NULL', 'None', 'NA', 'N/A', 'n/a', '<NA>')
         THEN 'missing_field:duracion_sintomas' END,
    CASE WHEN intensidad_dolor IS NULL OR intensidad_dolor IN ('', 'nan', 'NaN', 'null', 'NULL', 'None', 'NA', 'N/A', 'n/a', '<NA>')
         THEN 'missing_field:intensidad_dolor' END,
    CASE WHEN hora_envio IS NULL OR hora_envio IN ('', 'nan', 'NaN', 'null', 'NULL', 'None', 'NA', 'N/A', 'n/a', '<NA>')
         THEN 'missing_field:hora_envio' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM lines
