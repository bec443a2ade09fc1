"""Tests for the fitted models: holdout accuracy and invariants independent of the learned trees."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from lanecast import definitions
from lanecast.cli import main
from lanecast.columns import DELIVERED, LATE, PROBABILITY
from lanecast.models.boosting import num_training_tasks
from lanecast.models.delivery import (
    DELIVERY_BOOSTING,
    DELIVERY_TASK,
    LateDeliveryClassifier,
)
from lanecast.models.demand import DEMAND_BOOSTING, DEMAND_TASK
from lanecast.models.losses import LogLoss, SquaredError, loss_curve
from lanecast.operators.demand_features import build_demand_matrix
from lanecast.operators.lines import build_open_lines
from lanecast.operators.splits import training_rows, validation_rows
from lanecast.plans import fitted
from lanecast.plans.analysis import DecisionAnalysis, Training, fitted_demand
from lanecast.publishing.products import PRODUCT_NAMES, read_products
from lanecast.sources.marketplace import read_marketplace
from tests.comparing import (
    assert_same_rows,
    defined_result,
    to_dict,
    read_published_rows,
    sorted_rows,
    run_sql,
    settings,
)
from tests.made_up import MarketplaceBuilder

# For tests of job inputs and outputs, where model quality is irrelevant.
FEW_TREES = Training(
    replace(DELIVERY_BOOSTING, max_trees=3), replace(DEMAND_BOOSTING, max_trees=3)
)
WEEKS = {"c1": [6, 6, 6, 6, 6, 1, 1], "c2": [1, 1, 1, 1, 1, 3, 3]}


@pytest.fixture(scope="module")
def trained(spark, sample) -> DecisionAnalysis:
    """Train both models with their default settings."""
    return DecisionAnalysis.fitted(read_marketplace(spark, sample))


@pytest.fixture(scope="module")
def job_with_model(trained, tmp_path_factory):
    job_dir = tmp_path_factory.mktemp("job")
    trained.delivery.model.save(str(job_dir / "model"))
    return job_dir


def test_classifier_meets_validation_ranking_thresholds(trained, sample):
    metrics = to_dict(trained.delivery.metrics(), "metric", "value")
    report = defined_result(sample, "classifier_report").to_pylist()
    baseline = {row["metric"]: row["value"] for row in report}
    late_rate = validation_rows(trained.delivery.scored).agg(avg(LATE)).first()[0]
    assert metrics["ROC AUC"] >= 0.65 and metrics["Average Precision"] > late_rate
    for metric in ("Training Rows", "Validation Rows", "Late Delivery Rate"):
        assert metrics[metric] == baseline[metric]


def test_models_train_configured_number_of_trees(trained):
    assert trained.delivery.model.trees.getNumTrees == 220
    assert trained.demand.model.trees.getNumTrees == 130


def test_training_loss_decreases_and_models_beat_mean_baseline(trained):
    classifier = trained.delivery.model
    regressor = trained.demand.model
    delivery_matrix = classifier.encoder.encode(trained.delivery.orders, LATE, "split")
    demand_matrix = build_demand_matrix(trained.demand.panel, regressor.dictionary)
    for curve_df in (
        loss_curve(classifier.trees, delivery_matrix, DELIVERY_TASK, LogLoss()),
        loss_curve(regressor.trees, demand_matrix, DEMAND_TASK, SquaredError()),
    ):
        curve = curve_df.toPandas().set_index("round").sort_index()
        assert curve.train_loss[10] > curve.train_loss[60] > curve.train_loss.iloc[-1]
        assert curve.validation_loss.min() < curve.constant_loss.min()


def test_probabilities_are_calibrated_and_reach_high_risk_level(trained):
    def calibration_error(orders) -> float:
        return abs(orders.agg(avg(col(PROBABILITY) - col(LATE))).first()[0])

    scored = trained.delivery.scored
    assert calibration_error(training_rows(scored)) < 0.01
    # In this sample 8.2% of training orders are late, but only 5.4% of the 1,158 validation orders.
    assert calibration_error(validation_rows(scored)) < 0.03
    assert not validation_rows(scored).where("risk_level = 'High'").isEmpty()


def test_training_task_count_scales_with_row_count():
    assert [
        num_training_tasks(row_count)
        for row_count in (1, 410_000, 4_100_000, 41_000_000)
    ] == [1, 9, 82, 820]


def test_promised_lead_days_and_rolling_demand_are_top_features(trained):
    features = to_dict(trained.importance(), "position", "feature")
    assert list(features) == list(range(1, 38))
    assert features[19] == "promised_lead_days"
    # Same-day avg_price leaks whether anything sold, so it may rank first in a fully trained model.
    top_feature = next(name for name in features.values() if name != "avg_price")
    assert top_feature.startswith("rolling_")


def test_classifier_is_independent_of_validation_labels_and_partitioning(trained):
    orders = trained.delivery.orders
    medians = trained.delivery.model.line_medians
    flipped_label = when(col("split") == "train", col(LATE)).otherwise(1 - col(LATE))
    scores = [
        sorted_rows(
            LateDeliveryClassifier.fit(df, medians, FEW_TREES.delivery).score(orders)
        )
        for df in (orders, orders.withColumn(LATE, flipped_label).repartition(5))
    ]
    assert scores[0] == scores[1]


def test_top_series_forecast_is_close_to_recent_sales(trained, sample):
    forecast = trained.demand.forecast.toPandas()
    recent_units = trained.demand.held_out.agg(F.sum("units_sold")).first()[0]
    top_series_ids = defined_result(sample, "top_series")["series_id"].to_pylist()
    assert set(forecast.series_id) == set(top_series_ids)
    assert len(forecast) == 72 * 28 and forecast.notna().all(axis=None)
    assert forecast.forecast_units.min() >= 0
    assert recent_units / 1.5 < forecast.forecast_units.sum() < recent_units * 1.5


@pytest.fixture(scope="module")
def fitted_once():
    """Cache the demand model across queries with the same tables and settings."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fitted, "fitted_demand", cache(fitted_demand))
        yield


@pytest.mark.usefixtures("fitted_once")
def test_all_series_holdout_error_is_comparable_to_rolling_mean(spark, sample):
    holdout = fitted.fitted_demand_holdout(spark, sample).toPandas()
    assert len(holdout) == 28 * defined_result(sample, "forecast_seed").num_rows
    assert np.allclose(
        holdout.absolute_error, (holdout.units_sold - holdout.predicted_units).abs()
    )
    naive_error = np.linalg.norm(holdout.units_sold - holdout.rolling_mean_28)
    assert np.linalg.norm(holdout.absolute_error) <= 1.15 * naive_error


@pytest.mark.usefixtures("fitted_once")
def test_all_series_forecast_tracks_recent_sales(spark, sample):
    forecast = fitted.fitted_all_series_forecast(spark, sample).toPandas()
    totals = forecast.groupby("series_id").forecast_units.sum()
    panel = defined_result(sample, "demand_panel").to_pandas().sort_values("date")
    recent_units = (
        panel.groupby("series_id").tail(28).groupby("series_id").units_sold.sum()
    )
    assert (
        list(totals.index) == list(recent_units.index)
        and totals.corr(recent_units) >= 0.7
    )
    assert recent_units.sum() / 1.5 < totals.sum() < recent_units.sum() * 1.5


@pytest.fixture(scope="module")
def weekly(tmp_path_factory) -> str:
    """Write 40 weeks of sales for two states, each following its `WEEKS` pattern exactly."""
    builder = MarketplaceBuilder().customer("c2", "BB")
    for customer, daily_units in WEEKS.items():
        for day in range(280):
            for unit in range(daily_units[day % 7]):
                builder.sale(f"{customer}-{day}-{unit}", day, customer=customer)
    return builder.write(tmp_path_factory.mktemp("weekly"))


def test_fitted_forecast_captures_weekly_seasonality(spark, weekly):
    forecast = fitted.fitted_all_series_forecast(spark, weekly)
    actual = sorted_rows(
        forecast, "state_id", "date", "forecast_units", "forecast_revenue"
    )
    assert [row[2] for row in actual] == pytest.approx(
        WEEKS["c1"] * 4 + WEEKS["c2"] * 4, abs=0.1
    )
    assert [row[3] for row in actual] == pytest.approx(
        [10 * row[2] for row in actual], abs=0.06
    )


def test_fitted_backtest_beats_baseline_on_weekly_seasonality(spark, weekly):
    backtest = fitted.fitted_forecast_backtest(spark, weekly, FEW_TREES).toArrow()
    shared_cols = ["horizon_day", "date", "series_count", "actual_units"]
    assert_same_rows(
        backtest.select([*shared_cols, "baseline_mae"]).rename_columns(
            [*shared_cols, "mae"]
        ),
        defined_result(weekly, "forecast_backtest").select([*shared_cols, "mae"]),
    )
    assert np.mean(backtest["mae"]) < 0.5 * np.mean(backtest["baseline_mae"])


def test_fitted_backtest_does_not_leak_holdout_data(spark, tmp_path):
    builder = (
        MarketplaceBuilder()
        .customer("newcomer", "BB")
        .sale("first", 70, customer="newcomer")
    )
    for day in range(84):
        for unit in range(1 if day < 56 else 9):
            builder.sale(f"{day}-{unit}", day)
    backtest = fitted.fitted_forecast_backtest(
        spark, builder.write(tmp_path), FEW_TREES
    ).toPandas()
    assert (
        list(backtest.series_count) == [2] * 28
        and backtest.actual_units.sum() == 28 * 9 + 1
    )
    assert backtest.forecast_units.between(0.1, 1).all()


def test_fitted_backtest_requires_84_days_of_history(spark, tmp_path):
    with pytest.raises(ValueError, match="needs 84 days .* there are 83"):
        fitted.fitted_forecast_backtest(
            spark, MarketplaceBuilder().sale("o1").sale("o2", 82).write(tmp_path)
        )


def test_classifier_report_has_eight_metrics_in_range(spark, awkward):
    metrics = to_dict(
        fitted.fitted_classifier_report(spark, awkward, FEW_TREES), "metric", "value"
    )
    report = defined_result(awkward, "classifier_report").to_pylist()
    baseline = {row["metric"]: row["value"] for row in report}
    assert metrics.keys() == baseline.keys()
    for metric in ("Training Rows", "Validation Rows", "Late Delivery Rate"):
        assert metrics.pop(metric) == baseline[metric]
    assert all(0 <= value <= 1 for value in metrics.values())
    assert metrics["F1 Threshold"] in [hundredths / 100 for hundredths in range(5, 56)]


def test_feature_importances_are_sorted_and_scaled(spark, awkward):
    importances = fitted.fitted_feature_importance(spark, awkward, FEW_TREES)
    actual = importances.orderBy("position").collect()
    assert [row.position for row in actual] == list(range(1, 38))
    assert [row.model for row in actual] == ["Demand Forecast"] * 18 + [
        "Late Delivery Risk"
    ] * 19
    assert actual == sorted(
        actual, key=lambda row: (row.model, -row.importance, row.feature)
    )
    max_importance = max(0.001, *(abs(row.importance) for row in actual))
    expected_pcts = [
        max(2, 100 * abs(row.importance) / max_importance) for row in actual
    ]
    assert [row.relative_pct for row in actual] == pytest.approx(expected_pcts)


def test_exposure_job_publishes_consistent_lane_metrics(spark, awkward, tmp_path):
    lanes = fitted.inventory_exposure_job(
        spark, awkward, str(tmp_path), FEW_TREES
    ).toPandas()
    lanes = lanes.sort_values("position")
    published = read_published_rows(tmp_path, "inventory_exposure_recommendations")
    assert [row["series_id"] for row in published] == list(lanes.series_id)
    assert set(lanes.series_id) == set(
        defined_result(awkward, "top_series").to_pandas().series_id
    )
    assert lanes.inventory_exposure_score.is_monotonic_decreasing
    assert lanes.groupby("state_id").avg_delivery_risk_score.nunique().max() == 1

    demand_change = (
        lanes.forecast_units_28d / np.maximum(28 * lanes.avg_recent_units, 1) - 1
    )
    at_risk_share = (
        0.07
        + 0.08 * lanes.volatility_index.clip(0, 2)
        + 0.22 * demand_change.clip(0, 1.5) / 1.5
    )
    at_risk_share += 0.0024 * lanes.avg_delivery_risk_score
    assert np.allclose(lanes.demand_change_pct, demand_change)
    assert np.allclose(
        lanes.revenue_at_risk, lanes.forecast_revenue_28d * at_risk_share, atol=0.006
    )


def test_load_skips_incomplete_model_save(spark, trained, tmp_path):
    (tmp_path / "99990101T000000000000Z" / "trees").mkdir(parents=True)
    assert not LateDeliveryClassifier.is_saved(spark, str(tmp_path))
    trained.delivery.model.save(str(tmp_path))
    loaded = LateDeliveryClassifier.load(spark, str(tmp_path))
    assert loaded.trees.getNumTrees == trained.delivery.model.trees.getNumTrees


@pytest.mark.parametrize(
    "job", [fitted.demand_forecast_job, fitted.fitted_demand_holdout]
)
def test_demand_training_requires_57_days_of_history(spark, tmp_path, job):
    with pytest.raises(ValueError, match="at least 57 days .* there are 56"):
        job(spark, MarketplaceBuilder().sale("o1", 0).sale("o2", 55).write(tmp_path))


def test_both_models_train_on_57_days_and_two_orders(spark, tmp_path):
    data_dir = (
        MarketplaceBuilder().sale("o1", 0).sale("o2", 56).write(tmp_path / "tables")
    )
    queue = fitted.decision_queue_job(spark, data_dir, str(tmp_path / "out"), FEW_TREES)
    assert [
        row["lane"]
        for row in read_published_rows(tmp_path / "out", "decision_action_queue")
    ] == [*to_dict(queue, "position", "lane").values()]
    assert queue.dropna().count() == 1 + 2 + 6


def test_both_models_handle_overflowing_amounts(spark, tmp_path):
    builder = (
        MarketplaceBuilder()
        .sale("o1", 0, price="1e39")
        .sale("o2", 56, price="1e308")
        .item("o2", "2", "1e308")
    )
    analysis = DecisionAnalysis.fitted(builder.open(spark, tmp_path), FEW_TREES)
    assert analysis.delivery.scored.where(col(PROBABILITY).between(0, 1)).count() == 2
    assert analysis.forecast.where(col("forecast_units").between(0, 2)).count() == 28


def test_saved_model_scores_open_and_delivered_orders_identically(
    spark, trained, sample, job_with_model
):
    market = read_marketplace(spark, sample)
    delivered_orders = market.orders.where("order_status = 'delivered'").dropna(
        subset=[DELIVERED]
    )
    open_overrides = {
        "order_status": lit("shipped"),
        DELIVERED: lit(None).cast("timestamp_ntz"),
    }
    model = LateDeliveryClassifier.load(spark, str(job_with_model / "model"))
    scores = model.score_open(
        build_open_lines(
            replace(market, orders=delivered_orders.withColumns(open_overrides))
        )
    )
    assert_same_rows(scores, trained.delivery.scored.select(*scores.columns))


def test_scores_all_open_orders_even_with_unseen_values(spark, awkward, job_with_model):
    query = """-- uses: joined_lines
        SELECT order_id, min(customer_state) AS customer_state, sum(price) AS total_price
        FROM joined_lines
        WHERE order_status IN ('created', 'approved', 'shipped')
            AND COLUMNS('purchase|estimated|_state$|price|freight') IS NOT NULL
        GROUP BY 1"""
    expected = run_sql(awkward, definitions.render_sql(query))
    scores = fitted.score_open_orders(spark, awkward, str(job_with_model / "model"))
    valid_scores = scores.where(col(PROBABILITY).between(0, 1))
    assert_same_rows(valid_scores.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "sizes"),
    [
        (fitted.delivery_risk_job, {"model_metrics": 8, "feature_importance": 19}),
        (fitted.demand_forecast_job, {"model_metrics": 5, "feature_importance": 18}),
    ],
)
def test_single_model_job_publishes_result_metrics_and_importances(
    spark, awkward, tmp_path, job, sizes
):
    result = job(spark, awkward, str(tmp_path), FEW_TREES)
    row_counts = {
        path.name: len(read_published_rows(tmp_path, path.name))
        for path in tmp_path.iterdir()
    }
    assert sizes.items() < row_counts.items() and result.count() in row_counts.values()


def test_build_all_products_is_idempotent(spark, awkward, tmp_path):
    def run_build():
        summary = fitted.build_all_products(spark, awkward, str(tmp_path), FEW_TREES)
        published = vars(read_products(spark, str(tmp_path)))
        products = {name: df.toArrow() for name, df in published.items()}
        return to_dict(summary, "product", "row_count"), products

    row_counts, first_run = run_build()
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        _, second_run = run_build()

    query_names = ("top_series", "order_rollup", "seller_scorecard", "state_scorecard")
    series_count, order_count, seller_count, state_count = (
        defined_result(awkward, name).num_rows for name in query_names
    )
    expected = (
        28 * series_count,
        series_count,
        order_count,
        seller_count,
        state_count,
        6 * series_count,
        1,
        38,
        13,
        37,
    )
    assert row_counts == dict(zip(PRODUCT_NAMES, expected))
    for name in PRODUCT_NAMES:
        assert_same_rows(second_run[name], first_run[name])
    dashboard = json.loads((tmp_path / "dashboard.json").read_text(encoding="utf-8"))
    assert dashboard["kpis"]["delivery_orders_scored"] == order_count


def test_build_command_writes_nothing_when_exports_are_missing(spark, tmp_path, capsys):
    command = [
        "build",
        str(tmp_path),
        str(tmp_path / "out"),
        "--file",
        "sellers=shops.csv",
    ]
    assert main(command, spark) == 2
    message = capsys.readouterr().err
    assert "shops.csv" in message and "order_items.csv" in message
    assert not list(tmp_path.iterdir())
