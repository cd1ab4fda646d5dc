"""Each query with reference SQL returns exactly what DuckDB returns at sf0.01."""

from __future__ import annotations

import pytest

from intakeflow.plans import events, intake, training, views
from intakeflow.plans.reference_sql import reference_sql

from .compare import duckdb_views, rows_of_duckdb, rows_of_spark

QUERIES = {
    "event_level_counts": events.event_level_counts,
    "log_search": events.log_search,
    "run_event_timeline": events.run_event_timeline,
    "run_listing": events.run_listing,
    "latest_episode_per_patient": views.latest_episode_per_patient,
    "latest_prediction_per_patient": views.latest_prediction_per_patient,
    "known_patient_keys": views.known_patient_keys,
    "timestamp_plausibility": views.timestamp_plausibility,
    "model_input_assembly": views.model_input_assembly,
    "orphan_predictions": views.orphan_predictions,
    "pending_predictions_retry": views.pending_predictions_retry,
    "triage_rule_labels": training.triage_rule_labels,
    "disease_rule_labels": training.disease_rule_labels,
    "multi_hot_features": training.multi_hot_features,
    "stratified_split": training.stratified_split,
    "class_weights": training.class_weights,
    "confusion_matrix": training.confusion_matrix,
    "best_epoch": training.best_epoch,
    "validate_required_fields": intake.validate_required_fields,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_views(sf001)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, con, name):
    df = QUERIES[name](spark, sf001)
    got = rows_of_spark(df)
    want = rows_of_duckdb(con, reference_sql()[name], df.columns)
    assert len(got) == len(want)
    assert got == want
