"""Ordered decision lists that label forms.

Both label sets are first-match-wins rule lists over typed form columns,
compiled into a single `CASE WHEN` expression. A null comparison never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _has(chronic: Column, code: str) -> Column:
    return F.coalesce(F.array_contains(chronic, code), F.lit(False))


def triage_label(reason: Column, pain: Column, age: Column, fever: Column, breath: Column,
                 cough: Column, contact: Column, chronic: Column) -> Column:
    """Urgency Alta, Media or Baja by the ordered triage rules."""
    alta = (
        ((reason == "sintomas_neurologicos") & (pain >= 7))
        | ((reason == "dolor_toracico") & ((age >= 50) | _has(chronic, "cardiopatia") | (pain >= 8)))
        | (breath == "grave")
        | ((fever == "alta") & ((age >= 65) | _has(chronic, "inmunosupresion")))
        | ((reason == "traumatismo") & (pain >= 8))
    )
    only_none = (F.size(chronic) == 1) & (F.element_at(chronic, 1) == "ninguna")
    has_conditions = (F.size(chronic) > 0) & ~F.coalesce(only_none, F.lit(False))
    media = (
        (fever == "alta")
        | breath.isin("leve", "moderada")
        | (pain >= 7)
        | ((reason == "dolor_abdominal") & (pain >= 6))
        | ((contact == "si") & ((fever != "no") | (cough != "no")))
        | ((age >= 65) & ((pain > 0) | (fever != "no") | (breath != "no") | (cough != "no")))
        | (has_conditions & ((pain > 0) | (fever != "no")))
    )
    return F.when(alta, "Alta").when(media, "Media").otherwise("Baja")


def disease_label(reason: Column, pain: Column, age: Column, fever: Column, cough: Column,
                  contact: Column, chronic: Column, duration: Column) -> Column:
    """Suspected condition by eleven ordered rules, else inespecifico."""
    return (
        F.when((reason == "dolor_toracico")
               & ((age >= 50) | _has(chronic, "cardiopatia") | (pain >= 7)),
               "cardiopatia_aguda_sospecha")
        .when((reason == "sintomas_neurologicos") & ((pain >= 7) | (age >= 65)), "ictus_sospecha")
        .when(reason == "sintomas_neurologicos", "cefalea_migrana")
        .when((reason == "dificultad_respiratoria") & _has(chronic, "asma_epoc"),
              "asma_epoc_exacerbacion")
        .when((contact == "si")
              & ((fever != "no") | (cough != "no") | (reason == "dificultad_respiratoria")),
              "covid_sospecha")
        .when(reason.isin("dificultad_respiratoria", "fiebre") & (fever == "alta")
              & (cough == "con_flema"), "neumonia_sospecha")
        .when((reason == "dolor_abdominal") & (pain >= 7) & duration.isin("<24h", "1-3d"),
              "apendicitis_sospecha")
        .when(reason == "dolor_abdominal", "gastroenteritis")
        .when(reason == "traumatismo", "traumatismo")
        .when((reason == "fiebre")
              | ((reason == "otro") & (cough != "no") & (fever != "no")), "gripe_resfriado")
        .otherwise("inespecifico")
    )


def form_triage_label(reason_col: str = "motivo_principal") -> Column:
    """`triage_label` over the standard form column names."""
    return triage_label(F.col(reason_col), F.col("intensidad_dolor"), F.col("edad"),
                        F.col("fiebre_subjetiva"), F.col("dificultad_respiratoria_subjetiva"),
                        F.col("tos"), F.col("contacto_covid_reciente"),
                        F.col("enfermedades_cronicas"))


def form_disease_label(reason_col: str = "motivo_principal") -> Column:
    """`disease_label` over the standard form column names."""
    return disease_label(F.col(reason_col), F.col("intensidad_dolor"), F.col("edad"),
                         F.col("fiebre_subjetiva"), F.col("tos"), F.col("contacto_covid_reciente"),
                         F.col("enfermedades_cronicas"), F.col("duracion_sintomas"))
