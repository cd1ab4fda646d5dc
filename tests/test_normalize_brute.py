"""Normalisers against plain-Python statements of the same rules."""

from __future__ import annotations

import os
import re

import pytest

from intakeflow.plans import intake
from intakeflow.presets import clinical

from .conftest import data_root

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?")
KEY = ("source_file", "received_at", "row_index")


def null_like(value) -> bool:
    return value is None or value.strip().lower() in clinical.NULL_LIKE_TOKENS


def as_int(value):
    if null_like(value) or not DECIMAL.fullmatch(value.strip()):
        return None
    return int(value.strip().split(".")[0])


def chronic(value) -> list[str]:
    if null_like(value):
        return []
    items = value.split("|") if "|" in value else value.split(",") if "," in value else [value]
    out = []
    for item in items:
        x = item.strip().lower().replace(" ", "_").replace("-", "_")
        for src, dst in clinical.CHRONIC_FOLDS:
            x = x.replace(src, dst)
        if x in clinical.CHRONIC_ALLOWED and x not in out:
            out.append(x)
    if len(out) > 1 and clinical.CHRONIC_NONE in out:
        out.remove(clinical.CHRONIC_NONE)
    return out


def category(name, value):
    mapping, fallback = clinical.CATEGORY_SYNONYMS[name]
    if null_like(value):
        return fallback
    return mapping.get(value.strip().lower(), fallback)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalisers_match_python(spark, folder):
    path = os.path.join(data_root(), folder)
    lines = {tuple(r[k] for k in KEY): r.asDict() for r in intake.lines(spark, path).collect()}
    coerced = {tuple(r[k] for k in KEY): r for r in intake.coerce_and_clamp(spark, path).collect()}
    lists = {tuple(r[k] for k in KEY): r["enfermedades_cronicas"]
             for r in intake.normalize_chronic_conditions(spark, path).collect()}
    cats = {tuple(r[k] for k in KEY): r for r in intake.normalize_categories(spark, path).collect()}
    for key, row in lines.items():
        age = as_int(row["edad"])
        assert coerced[key]["edad"] == max(0, min(120, 0 if age is None else age))
        pain = as_int(row["intensidad_dolor"])
        assert coerced[key]["intensidad_dolor"] == max(0, min(10, 0 if pain is None else pain))
        hour = as_int(row["hora_envio"])
        hour = row["received_at"].hour if hour is None else hour
        assert coerced[key]["hora_envio"] == max(0, min(23, hour))
        assert coerced[key]["peso_kg"] == as_int(row["peso_kg"])
        assert lists[key] == chronic(row["enfermedades_cronicas"]), row["enfermedades_cronicas"]
        for name in clinical.CATEGORY_SYNONYMS:
            assert cats[key][name] == category(name, row[name]), (name, row[name])
