"""Small frames built by the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from intakeflow.presets import clinical

BASE_FORM = {
    "edad": "45", "sexo": "F", "peso_kg": "70", "altura_cm": "165",
    "enfermedades_cronicas": "ninguna", "fumador": "no", "embarazo": "no",
    "motivo_principal": "otro", "duracion_sintomas": "<24h", "intensidad_dolor": "2",
    "fiebre_subjetiva": "no", "dificultad_respiratoria_subjetiva": "no", "tos": "no",
    "contacto_covid_reciente": "no", "hora_envio": "10",
}
FORM_SCHEMA = ("source_file string, received_at timestamp, row_index bigint, "
               + ", ".join(f"{c} string" for c in clinical.FORM_COLUMNS) + ", nombre string")
T0 = dt.datetime(2026, 3, 1, 10, 30)


def form_rows(spark, changes: list[dict], source_file: str = "f.csv", received_at=T0):
    rows = []
    for i, change in enumerate(changes):
        cells = dict(BASE_FORM, **change)
        rows.append((source_file, received_at, i, *[cells[c] for c in clinical.FORM_COLUMNS],
                     cells.get("nombre")))
    return spark.createDataFrame(rows, FORM_SCHEMA)
