"""What the jobs on single files, identifiers and reject rates leave in their tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from intakeflow.plans import batch, intake
from intakeflow.session import new_run_dir
from intakeflow.sources.tables import read_table
from intakeflow.streaming import alerts, reject_rate


def test_one_file_is_loaded_once(spark, sf0001):
    out = new_run_dir(spark, "one-file")
    forms = batch.intake_batch_file(spark, sf0001, out_dir=out).collect()
    name = forms[0].source_file
    lines = intake.validate_and_split(spark, sf0001).where(F.col("source_file") == name).collect()
    first = min(r.received_at for r in lines)
    valid = {r.row_index for r in lines if r.received_at == first and r.valid}
    assert {r.row_index for r in forms} == valid
    for _ in range(2):
        patients = spark.read.parquet(f"{out}/patients").collect()
        assert {(r.source_file, r.row_index) for r in patients} == {(name, i) for i in valid} and len(patients) == len(valid)
        rejects = {r.row_index for r in spark.read.parquet(f"{out}/rejects").collect()}
        assert rejects == {r.row_index for r in lines if r.received_at == first and not r.valid}
        events = [r.event for r in spark.read.parquet(f"{out}/events").orderBy("seq").collect()]
        assert events[0] == "pipeline.run.start" and events[-1] == "pipeline.run.end" and len(events) == len(set(events))
        batch.intake_batch_file(spark, sf0001, name, out)


def test_identifiers_leave_the_table_with_one_event_each(spark, sf0001):
    out = new_run_dir(spark, "identifiers")
    report = {r.column_name: r.non_null_cells for r in intake.drop_identifier_columns(spark, sf0001, out).collect()}
    forms, cleaned = read_table(spark, sf0001, "intake_forms"), spark.read.parquet(f"{out}/intake_forms")
    assert set(report) == {"nombre", "dni", "email", "telefono"} == set(forms.columns) - set(cleaned.columns)
    assert report == {c: forms.where(F.col(c).isNotNull()).count() for c in report}
    kept = forms.select(*cleaned.columns)
    assert kept.count() == cleaned.count() and kept.exceptAll(cleaned).count() == 0
    assert {r.message.split(": ")[1] for r in spark.read.parquet(f"{out}/identifier_events").collect()} == set(report)


def test_hours_with_many_rejects_become_alerts(spark, sf0001):
    out = reject_rate.run_reject_rate_stream(spark, sf0001, threshold=0.0)
    high = {r.window_start.strftime("%Y-%m-%dT%H") for r in reject_rate.reject_rate_batch(spark, sf0001, 0.0).where("alert").collect()}
    table = alerts.current_alerts(spark, out, sf0001)
    raised = table.where("source_event = 'pipeline.reject_rate.high'").collect()
    assert high and {r.correlation_id for r in raised} == high and len(raised) == len(high)
    assert table.count() == len(high) + read_table(spark, sf0001, "alerts").count()
