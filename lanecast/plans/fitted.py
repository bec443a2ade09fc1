"""Boosted tree training jobs. Jobs that publish use a new folder if `output_dir` is not set."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanecast.columns import LATE
from lanecast.models import versions
from lanecast.models.delivery import DELIVERY_TASK, LateDeliveryClassifier
from lanecast.models.demand import DEMAND_TASK, DemandRegressor
from lanecast.models.explanations import explain_orders
from lanecast.models.histograms import EarlyStopping
from lanecast.models.losses import (
    LogLoss,
    Loss,
    SquaredError,
    holdout_losses,
    loss_curve,
)
from lanecast.models.saved_build import SavedBuild
from lanecast.operators import forecast
from lanecast.operators.demand import Panel
from lanecast.operators.exposure import EXPOSURE_ORDER
from lanecast.operators.importance import (
    ModelTask,
    combine_importances,
    with_relative_importance,
)
from lanecast.operators.kpis import BuildLabels
from lanecast.operators.lines import OPEN_STATUSES, build_open_lines
from lanecast.operators.ranking import with_position
from lanecast.operators.reshaping import literal_table
from lanecast.operators.scorecards import order_predictions
from lanecast.operators.splits import with_chronological_split
from lanecast.plans.analysis import (
    CLASSIFIER_COLUMNS,
    DecisionAnalysis,
    DeliveryRiskAnalysis,
    DemandAnalysis,
    Training,
    fitted_delivery,
    fitted_demand,
    build_top_series_panel,
    load_or_train_classifier,
    train_demand,
)
from lanecast.plans.publication import publish_build
from lanecast.plans.staging import (
    read_delivered,
    stage_daily_demand,
    stage_orders,
    stage_orders_and_demand,
)
from lanecast.publishing.privacy import require_anonymous
from lanecast.publishing.products import publish, reconcile
from lanecast.sources import filesystem
from lanecast.sources.marketplace import (
    Marketplace,
    export_marketplace_csv,
    read_marketplace,
    read_marketplace_csv,
)
from lanecast.workspace import run_in_parallel, result_folder, scratch_folder, stage


def build_products(
    marketplace: Marketplace,
    output_dir: str,
    training: Training = Training(),
    labels: BuildLabels = BuildLabels(),
    model_dir: str | None = None,
) -> DataFrame:
    """Build and publish the ten products and the dashboard payload from the six source tables.

    Each model is fitted once, so all products are consistent. If `model_dir` is given, both models
    are saved there for scoring open orders and refreshing the products later. Returns each
    product's size and control total, read from the published files. A rerun overwrites any partial
    output from an interrupted run.
    """
    decisions = DecisionAnalysis.fitted(marketplace, training)
    products = decisions.products(labels)
    publish_build(products, output_dir, labels)
    if model_dir:
        SavedBuild(
            decisions.delivery.model,
            decisions.demand.model,
            products.model_metrics,
            products.feature_importance,
            products.inventory_exposure_recommendations,
            training.series,
            labels,
        ).save(model_dir)
    return reconcile(marketplace.spark, output_dir)


def build_all_products(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Run the pipeline from CSV exports to published products and return each product's size.

    The Parquet tables are first exported to CSV, so the run covers every step of `lanecast build`.
    """
    target_dir = result_folder(spark, output_dir, "products")
    with scratch_folder(spark, "exports") as export_dir:
        export_marketplace_csv(spark, folder, export_dir)
        marketplace = read_marketplace_csv(spark, export_dir)
        return build_products(marketplace, target_dir, training).drop("control_total")


def delivery_risk_job(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Train the late-delivery classifier on the earliest orders, and score every order.

    Publishes the predictions, both scorecards, the metrics and the feature importance. The returned
    `split` column indicates whether each order was used for training.
    """
    risk = fitted_delivery(spark, folder, training)
    scored_df = order_predictions(risk.scored, "split")
    states_df, metrics_df, importance_df = run_in_parallel(
        spark, lambda: risk.states, risk.metrics, risk.importance
    )
    publish(
        spark,
        result_folder(spark, output_dir, "delivery-risk"),
        delivery_risk_predictions=risk.predictions(),
        seller_risk_summary=risk.sellers(),
        state_delivery_summary=states_df,
        model_metrics=metrics_df,
        feature_importance=importance_df,
    )
    return scored_df


def demand_forecast_job(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Train one demand model on the top series, and forecast their next 28 days.

    Publishes the forecast, the metrics and the feature importance. Requires 57 days of history.
    """
    demand = fitted_demand(spark, folder, training)
    forecast_df, importance_df = run_in_parallel(
        spark, lambda: demand.forecast, demand.importance
    )
    publish(
        spark,
        result_folder(spark, output_dir, "demand-forecast"),
        demand_forecast=forecast_df,
        model_metrics=demand.metrics(),
        feature_importance=importance_df,
    )
    return forecast_df


def inventory_exposure_job(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Train both models, and rank the top lanes by the resulting inventory exposure.

    Publishes the recommendations, which tell planners where to reserve capacity.
    """
    exposure_df = DecisionAnalysis.fitted(
        read_delivered(spark, folder), training
    ).exposure
    target_dir = result_folder(spark, output_dir, "inventory-exposure")
    publish(spark, target_dir, inventory_exposure_recommendations=exposure_df)
    return with_position(exposure_df, EXPOSURE_ORDER)


def decision_queue_job(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Train both models, and rank the recommended actions.

    Publishes the scenarios, the KPI row and the action queue for daily use by the operations team.
    """
    decisions = DecisionAnalysis.fitted(read_delivered(spark, folder), training)
    queue_df, metrics_df = run_in_parallel(
        spark, lambda: stage(decisions.queue(), "queue"), decisions.metrics
    )
    publish(
        spark,
        result_folder(spark, output_dir, "decision-queue"),
        what_if_scenarios=decisions.grid,
        executive_kpis=decisions.kpis(metrics_df),
        decision_action_queue=queue_df,
    )
    return queue_df


def full_training_job(
    spark: SparkSession, folder: str, training: Training = Training()
) -> DataFrame:
    """Train both models for all boosting rounds and return the training and holdout loss per round.

    The curves show where additional trees stop reducing holdout loss, and whether a model beats
    predicting the training mean. Delivery uses log loss and demand uses squared error. Holdout rows
    are used only for scoring. Raises ValueError if either model has no training rows.
    """
    orders, daily_demand_df = stage_orders_and_demand(
        read_delivered(spark, folder), CLASSIFIER_COLUMNS
    )

    def compute_delivery_loss_curve() -> DataFrame:
        risk = DeliveryRiskAnalysis.fitted(orders, training)
        features_df = risk.model.encoder.encode(risk.orders, LATE, "split")
        return loss_curve(risk.model.trees, features_df, DELIVERY_TASK, LogLoss())

    def compute_demand_loss_curve() -> DataFrame:
        model, features_df = train_demand(
            build_top_series_panel(daily_demand_df, training.series), training
        )
        return loss_curve(model.trees, features_df, DEMAND_TASK, SquaredError())

    delivery_df, demand_df = run_in_parallel(
        spark, compute_delivery_loss_curve, compute_demand_loss_curve
    )
    return stage(delivery_df.unionByName(demand_df), "loss-curves")


def early_stopping_job(
    spark: SparkSession,
    folder: str,
    model_dir: str | None = None,
    training: Training = Training(),
    stopping: EarlyStopping = EarlyStopping(),
) -> DataFrame:
    """Train both models with early stopping on a 10% validation set, then save and evaluate them.

    This skips rounds that would only overfit, and enables the demand model's L2 penalty. If there
    are too few rows for a validation set, all rounds are run. Both models are saved as a new
    version under `model_dir`, then reloaded and evaluated on the holdout set. Raises ValueError if
    either model has no training rows.
    """
    training = training.stopped_early(stopping)
    version_path = versions.new_version_path(
        result_folder(spark, model_dir, "stopped-models")
    )
    orders, daily_demand_df = stage_orders_and_demand(
        read_delivered(spark, folder), CLASSIFIER_COLUMNS
    )

    def evaluate_model(
        model: LateDeliveryClassifier | DemandRegressor,
        df: DataFrame,
        task: ModelTask,
        loss: Loss,
    ) -> dict:
        model_info = {"model": task.name, "rounds": model.trees.getNumTrees}
        return (
            model_info | model.progress | holdout_losses(model.predict, df, task, loss)
        )

    def train_and_evaluate_delivery() -> dict:
        risk = DeliveryRiskAnalysis.fitted(orders, training)
        risk.model.write(version_path)
        model = LateDeliveryClassifier.read(spark, version_path)
        features_df = model.encoder.encode(risk.orders, LATE, "split")
        return evaluate_model(model, features_df, DELIVERY_TASK, LogLoss())

    def train_and_evaluate_demand() -> dict:
        model, features_df = train_demand(
            build_top_series_panel(daily_demand_df, training.series), training
        )
        model.write(path := filesystem.join(version_path, "demand"))
        return evaluate_model(
            DemandRegressor.read(spark, path), features_df, DEMAND_TASK, SquaredError()
        )

    schema = (
        "model string, fit_rows long, watch_rows long, rounds int, watch_losses array<double>, "
        "validation_loss double, constant_loss double"
    )
    return literal_table(
        spark,
        run_in_parallel(spark, train_and_evaluate_delivery, train_and_evaluate_demand),
        schema,
    )


def order_risk_explanations(
    spark: SparkSession,
    folder: str,
    model_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Compute the contribution of each of the 19 features to every delivered order's late risk.

    This shows planners why an order was flagged. The classifier is loaded from `model_dir`; if none
    exists, one is trained and saved first. The explanations are written as Parquet to a new folder
    under `explanations` in the model directory, then read back.
    """
    model_root = result_folder(spark, model_dir, "model")
    marketplace = read_delivered(spark, folder)
    if LateDeliveryClassifier.is_saved(spark, model_root):
        model = LateDeliveryClassifier.load(spark, model_root)
        staged_orders = stage_orders(
            marketplace, CLASSIFIER_COLUMNS, model.line_medians
        )
        orders_df = with_chronological_split(staged_orders.rows)
    else:
        risk = DeliveryRiskAnalysis.fitted(
            stage_orders(marketplace, CLASSIFIER_COLUMNS), training
        )
        risk.model.save(model_root)
        model = LateDeliveryClassifier.load(spark, model_root)
        orders_df = risk.orders

    explanations_df = explain_orders(model, orders_df, "split")
    require_anonymous({"explanations": explanations_df})
    path = versions.new_version_path(filesystem.join(model_root, "explanations"))
    explanations_df.write.parquet(path)
    return spark.read.schema(explanations_df.schema).parquet(path)


def fitted_classifier_report(
    spark: SparkSession, folder: str, training: Training = Training()
) -> DataFrame:
    """Return the classifier's eight performance and size metrics on the latest 22% of orders.

    Nothing is published, so use this to experiment with `training` settings.
    """
    return fitted_delivery(spark, folder, training).metrics().drop("position")


def fitted_demand_holdout(
    spark: SparkSession, folder: str, training: Training = Training()
) -> DataFrame:
    """Return one-day-ahead, out-of-sample predictions for the last 28 days of every series.

    The rolling mean is included to show where the model improves on it.
    """
    demand = fitted_demand(spark, folder, replace(training, series=None))
    result_columns = ("predicted_units", "absolute_error", "percentage_error")
    return demand.holdout().select(
        "series_id", "date", "units_sold", "rolling_mean_28", *result_columns
    )


def fitted_all_series_forecast(
    spark: SparkSession, folder: str, training: Training = Training()
) -> DataFrame:
    """Fit the demand model and forecast the next 28 days for all series, not just the top ones.

    A single global model lets sparse series benefit from patterns learned on high-volume series.
    """
    return fitted_demand(spark, folder, replace(training, series=None)).forecast


def fitted_forecast_backtest(
    spark: SparkSession, folder: str, training: Training = Training()
) -> DataFrame:
    """Backtest the fitted forecast for all series on the last 28 observed days, per horizon day.

    The published metrics cover only one-day-ahead error. This reports the error of the 28-day
    forecast that planners use, alongside the baseline MAE. Requires 84 days of history.
    """
    daily_demand_df = stage_daily_demand(read_delivered(spark, folder))
    forecast.validate_backtest_history(Panel.spanning(daily_demand_df))
    fitted = DemandAnalysis.fitted(daily_demand_df, replace(training, series=None))
    errors_df = forecast.backtest_from_seeds(fitted.panel, fitted.model.forecast)
    baseline = DemandAnalysis.baseline(daily_demand_df)
    baseline_errors_df = forecast.backtest(baseline.panel, baseline.model.forecast)
    return errors_df.join(
        baseline_errors_df.select("horizon_day", col("mae").alias("baseline_mae")),
        "horizon_day",
    )


def fitted_feature_importance(
    spark: SparkSession, folder: str, training: Training = Training()
) -> DataFrame:
    """Compute permutation feature importance on the holdout set for both fitted models.

    This helps users interpret the models. Correlated features substitute for each other, so their
    individual scores understate their combined importance.
    """
    orders, daily_demand_df = stage_orders_and_demand(
        read_delivered(spark, folder), CLASSIFIER_COLUMNS
    )
    importances = run_in_parallel(
        spark,
        lambda: DemandAnalysis.fitted(daily_demand_df, training).importance(),
        lambda: DeliveryRiskAnalysis.fitted(orders, training).importance(),
    )
    importance_df = with_relative_importance(
        stage(combine_importances(*importances), "importance")
    )
    return importance_df.select(
        "model", "feature", "importance", "relative_pct", "position"
    )


def score_open_orders(
    spark: SparkSession,
    folder: str,
    model_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Score the late-delivery risk of open orders so that planners can act before delivery.

    The classifier is loaded from `model_dir`, along with its training dictionaries and medians.
    If none exists, one is trained on the delivered orders and saved first.
    """
    model = load_or_train_classifier(
        spark, folder, result_folder(spark, model_dir, "model"), training
    )
    return model.score_open(
        build_open_lines(read_marketplace(spark, folder, OPEN_STATUSES))
    )
