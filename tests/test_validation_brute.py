"""validate_and_split against a plain-Python statement of the same rules."""

from __future__ import annotations

import os
import re

import pytest

from intakeflow.plans import intake
from intakeflow.presets import clinical

from .conftest import data_root

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?")


def missing(value) -> bool:
    return value is None or value == "" or value in clinical.MISSING_TOKENS


def python_reasons(row: dict) -> list[str]:
    out = [f"missing_field:{f}" for f in clinical.REQUIRED_FIELDS if missing(row[f])]
    for name, rule in clinical.FIELD_RULES:
        value = row[name]
        if missing(value):
            if name not in clinical.REQUIRED_FIELDS and not rule["nullable"]:
                out.append(f"{name}:missing_value")
            continue
        if rule["type"] == "int":
            text = value.strip()
            if not DECIMAL.fullmatch(text):
                out.append(f"{name}:type_int")
                continue
            number = int(text.split(".")[0])
            if number < rule["min"]:
                out.append(f"{name}:min:{rule['min']}")
            elif number > rule["max"]:
                out.append(f"{name}:max:{rule['max']}")
        elif value not in rule["values"]:
            out.append(f"{name}:enum")
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reasons_match_python_rules(spark, folder):
    path = os.path.join(data_root(), folder)
    lines = {(r["source_file"], r["received_at"], r["row_index"]): r.asDict()
             for r in intake.lines(spark, path).collect()}
    got = {(r["source_file"], r["received_at"], r["row_index"]): (r["valid"], r["reasons"])
           for r in intake.validate_and_split(spark, path).collect()}
    assert got.keys() == lines.keys()
    for key, row in lines.items():
        expected = python_reasons(row)
        assert got[key] == (not expected, expected), (key, row)
