"""Tests for published outputs, the dashboard document and release rules. Bad data is synthetic."""

from __future__ import annotations

import csv
import json
import math
import shutil
from pathlib import Path

import pytest
from lanecast.operators.kpis import BuildLabels
from lanecast.plans import delivery
from lanecast.publishing.products import publish
from lanecast.publishing.release import ReleaseThresholds, check_release
from lanecast.publishing.views import view
from tests.comparing import (
    defined_result,
    read_published_rows,
)
from tests.made_up import table

LABELS = BuildLabels(
    owner="Planning Team", data_sources="Made-up exports", title="Outlook é"
)
LOW_THRESHOLDS = ReleaseThresholds(series=10, orders=100)


def failed_rules(
    spark, output_dir: Path, thresholds: ReleaseThresholds = LOW_THRESHOLDS
) -> dict:
    results = check_release(spark, str(output_dir), thresholds).collect()
    assert len(results) == 20
    return {rule: observed for rule, observed, passed in results if not passed}


def test_republishing_overwrites_partial_output(spark, tmp_path):
    (tmp_path / "model_metrics").mkdir()
    (tmp_path / "model_metrics" / "part-99999.csv").write_text("metric\nstale\n")
    (tmp_path / "notes.txt").write_text("not ours")
    metrics_df = table(
        spark, "metric string, position long", [("second", 2), ("first", 1)]
    )
    for _ in range(2):
        publish(spark, str(tmp_path), model_metrics=metrics_df)
    assert read_published_rows(tmp_path, "model_metrics") == [
        {"metric": "first"},
        {"metric": "second"},
    ]
    assert (tmp_path / "notes.txt").exists()


def test_publish_writes_nothing_if_any_table_has_a_customer_id(spark, tmp_path):
    clean_df = table(spark, "position long, metric string", [(1, "MAE")])
    pii_df = clean_df.withColumnRenamed("metric", "Customer_ID")
    with pytest.raises(ValueError, match="feature_importance.customer_id"):
        publish(spark, str(tmp_path), model_metrics=clean_df, feature_importance=pii_df)
    assert not list(tmp_path.iterdir())


def test_prediction_json_records_round_trip(spark, awkward):
    expected_rows = (
        defined_result(awkward, "ranked_predictions").sort_by("position").to_pylist()
    )
    actual_rows = (
        delivery.prediction_json_records(spark, awkward).orderBy("position").collect()
    )
    for row, expected in zip(actual_rows, expected_rows, strict=True):
        assert (row.order_id, row.position) == (
            expected["order_id"],
            expected.pop("position"),
        )
        expected["order_purchase_date"] = expected["order_purchase_date"].isoformat()
        record = json.loads(row.record)
        assert list(record) == list(expected) and record == pytest.approx(expected)
        assert row.null_fields == list(expected.values()).count(None)
