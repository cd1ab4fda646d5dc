"""The web form contract against a plain-Python statement of the same rules."""

from __future__ import annotations

import json
import os

import pytest

from intakeflow.plans import online
from intakeflow.presets import clinical

from .conftest import data_root
from .test_validation_brute import python_reasons


def python_contract(payload: str, received_at):
    try:
        obj = json.loads(payload)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return False, ["invalid_json"], {}
    cells = {}
    for name in clinical.FORM_COLUMNS:
        value = obj.get(name)
        if isinstance(value, list):
            value = "|".join(str(v) for v in value)
        elif value is not None:
            value = value if isinstance(value, str) else json.dumps(value)
        if value is None and name in clinical.WEB_FORM_DEFAULTS:
            value = clinical.WEB_FORM_DEFAULTS[name]
        if value is None and name == "hora_envio":
            value = str(received_at.hour)
        cells[name] = value
    reasons = python_reasons(cells)
    return not reasons, reasons, cells


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contract_matches_python(spark, folder):
    path = os.path.join(data_root(), folder)
    web = spark.read.parquet(f"{path}/web_forms.parquet")
    firsts = {r["correlation_id"]: r for r in online.first_submissions(web).collect()}
    got = {r["correlation_id"]: r for r in online.web_form_contract(spark, path).collect()}
    assert got.keys() == firsts.keys()
    for cid, first in firsts.items():
        accepted, reasons, cells = python_contract(first["payload"], first["received_at"])
        r = got[cid]
        assert (r["accepted"], r["reasons"]) == (accepted, reasons), first["payload"]
        if accepted:
            assert r["edad"] == int(cells["edad"].strip().split(".")[0])
            assert r["hora_envio"] == int(cells["hora_envio"].strip().split(".")[0])
            assert (r["sexo"], r["fumador"], r["embarazo"]) == (
                cells["sexo"], cells["fumador"], cells["embarazo"])
