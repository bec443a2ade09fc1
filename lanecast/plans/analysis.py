"""The delivery risk and demand pipeline branches, and the decision analysis that joins them.

    lines -+-> orders -> delivery model -> scored orders -> state scorecard -+
           |                                                                 +-> exposure -> ...
           +-> daily demand -> panel -> demand model -> forecast ------------+

Each branch uses either a baseline or a fitted model; the downstream steps are identical.
Results are computed lazily and staged when several downstream steps read them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from lanecast.columns import APPROVED, DELIVERED, LATE, PROMISED, PURCHASED, SERIES
from lanecast.models.boosting import BoostingParams
from lanecast.models.delivery import (
    DELIVERY_BOOSTING,
    DELIVERY_TASK,
    LateDeliveryClassifier,
    PromiseBaseline,
)
from lanecast.models.demand import (
    DEMAND_BOOSTING,
    DEMAND_TASK,
    DemandRegressor,
    TrailingAverageBaseline,
    validate_training_history,
)
from lanecast.models.histograms import EarlyStopping
from lanecast.models.saved_build import SavedBuild
from lanecast.operators import evaluation, scenarios, scorecards
from lanecast.operators.actions import build_action_queue
from lanecast.operators.demand import TOP_SERIES_COUNT, Panel, filter_to_top_series
from lanecast.operators.demand_features import (
    HOLDOUT_DAYS,
    build_demand_matrix,
    build_history,
    count_history_days,
)
from lanecast.operators.encoding import build_dictionary
from lanecast.operators.exposure import (
    join_lane_context,
    score_exposure,
    with_revenue_at_risk,
)
from lanecast.operators.forecast import sum_over_horizon, build_forecast_output
from lanecast.operators.importance import permutation_importance, combine_importances
from lanecast.operators.kpis import BuildLabels, summarise_kpis
from lanecast.operators.orders import MONEY_COLUMNS, ORDER_COLUMNS
from lanecast.operators.series import build_forecast_seeds
from lanecast.operators.splits import validation_rows, with_chronological_split
from lanecast.plans.staging import (
    StagedOrders,
    read_delivered,
    stage_daily_demand,
    stage_orders,
    stage_orders_and_demand,
)
from lanecast.publishing.products import Products
from lanecast.sources.marketplace import Marketplace
from lanecast.workspace import run_in_parallel, stage

# Order columns required by each model.
BASELINE_COLUMNS = (
    PURCHASED,
    "customer_state",
    "promised_lead_days",
    "actual_delivery_days",
    LATE,
)
CLASSIFIER_COLUMNS = tuple(
    name
    for name in ORDER_COLUMNS
    if name not in (APPROVED, DELIVERED, PROMISED, "customer_city")
)
# Order columns required by the predictions output and both scorecards.
PRODUCT_COLUMNS = (*scorecards.EXPORTED_ORDER_COLUMNS, "seller_id")


@dataclass(frozen=True)
class Training:
    """Training configuration for the delivery and demand models.

    `series` is the number of top series to model; None means all. For
    `consistent_features`, see `lanecast.operators.forecast.forecast_recursively`.
    """

    delivery: BoostingParams = DELIVERY_BOOSTING
    demand: BoostingParams = DEMAND_BOOSTING
    series: int | None = TOP_SERIES_COUNT
    consistent_features: bool = False

    def stopped_early(self, stopping: EarlyStopping = EarlyStopping()) -> Training:
        """Return a copy with early stopping enabled for both models."""
        delivery, demand = (
            replace(params, stopping=stopping)
            for params in (self.delivery, self.demand)
        )
        return replace(self, delivery=delivery, demand=demand)


@dataclass(frozen=True)
class DeliveryRiskAnalysis:
    """A delivery risk model and its predictions for the training and validation orders."""

    orders: DataFrame
    model: PromiseBaseline | LateDeliveryClassifier

    @classmethod
    def baseline(cls, staged: StagedOrders) -> DeliveryRiskAnalysis:
        """Build the analysis with the closed-form baseline. Orders must include `BASELINE_COLUMNS`."""
        orders = with_chronological_split(staged.rows)
        return cls(orders, PromiseBaseline.fit(orders))

    @classmethod
    def fitted(
        cls, staged: StagedOrders, training: Training = Training()
    ) -> DeliveryRiskAnalysis:
        """Build the analysis with boosted trees. Orders must include `CLASSIFIER_COLUMNS`."""
        orders = with_chronological_split(staged.rows)
        model = LateDeliveryClassifier.fit(
            orders, staged.line_medians, training.delivery
        )
        return cls(orders, model)

    @cached_property
    def scored(self) -> DataFrame:
        """All orders with their risk scores, including training orders."""
        scored = self.model.score(self.orders)
        # Baseline scores are cheaper to recompute than to stage; scores from hundreds of trees are not.
        return (
            scored
            if isinstance(self.model, PromiseBaseline)
            else stage(scored, "scored-orders")
        )

    @cached_property
    def states(self) -> DataFrame:
        return stage(scorecards.score_states(self.scored), "states")

    def predictions(self) -> DataFrame:
        return scorecards.order_predictions(self.scored)

    def sellers(self) -> DataFrame:
        return scorecards.score_sellers(self.scored)

    def holdout(self) -> DataFrame:
        """Return the scored orders in the validation split."""
        return validation_rows(self.scored)

    def metrics(self) -> DataFrame:
        return evaluation.report_classifier(self.scored)

    def importance(self) -> DataFrame:
        validation_features = self.model.prepare(validation_rows(self.orders))
        return permutation_importance(validation_features, DELIVERY_TASK, self.model)


@dataclass(frozen=True)
class DemandAnalysis:
    """A demand model with its holdout predictions for a panel's last 28 days and its 28-day forecast."""

    panel: Panel
    held_out: DataFrame
    model: TrailingAverageBaseline | DemandRegressor

    @classmethod
    def baseline(cls, daily_demand: DataFrame) -> DemandAnalysis:
        """Build the analysis with the closed-form baseline for all series in the staged daily demand."""
        panel = Panel.spanning(daily_demand)
        return cls(panel, build_history(panel, HOLDOUT_DAYS), TrailingAverageBaseline())

    @classmethod
    def fitted(
        cls, daily_demand: DataFrame, training: Training = Training()
    ) -> DemandAnalysis:
        """Build the analysis with boosted trees for the series selected by `training`."""
        panel = build_top_series_panel(daily_demand, training.series)
        model, feature_matrix = train_demand(panel, training)
        return cls(panel, validation_rows(feature_matrix), model)

    @classmethod
    def refreshed(
        cls, daily_demand: DataFrame, saved_build: SavedBuild
    ) -> DemandAnalysis:
        """Build the analysis for the current top series, reusing a saved model and its encodings."""
        panel = build_top_series_panel(daily_demand, saved_build.series)
        validate_training_history(panel)
        feature_matrix = build_demand_matrix(panel, saved_build.demand.dictionary)
        return cls(panel, validation_rows(feature_matrix), saved_build.demand)

    @cached_property
    def series(self) -> DataFrame:
        """One row per series with its recent demand, forecast seed and `future_units`."""
        return stage(self.model.forecast(build_forecast_seeds(self.panel)), "series")

    @cached_property
    def forecast(self) -> DataFrame:
        return build_forecast_output(self.series)

    def holdout(self) -> DataFrame:
        """Return one-step-ahead predictions and errors for the holdout days, using actual history."""
        return evaluation.with_forecast_errors(self.model.predict(self.held_out))

    def metrics(self) -> DataFrame:
        training_days = max(count_history_days(self.panel) - HOLDOUT_DAYS, 0)
        return evaluation.report_forecast(self.holdout(), training_days)

    def importance(self) -> DataFrame:
        return permutation_importance(self.held_out, DEMAND_TASK, self.model)


@dataclass(frozen=True)
class DecisionAnalysis:
    """Exposure, scenarios, the action queue and KPIs derived from the delivery and demand models."""

    delivery: DeliveryRiskAnalysis
    states: DataFrame
    demand: DemandAnalysis
    forecast: DataFrame
    saved: SavedBuild | None = None

    @classmethod
    def baseline(
        cls, marketplace: Marketplace, columns: Sequence[str] = PRODUCT_COLUMNS
    ) -> DecisionAnalysis:
        """Build the baseline analysis for all series. `columns` lists the order columns the caller needs."""
        required_columns = [*BASELINE_COLUMNS, *MONEY_COLUMNS, *columns]
        orders, daily_demand = stage_orders_and_demand(marketplace, required_columns)
        return cls._from_branches(
            marketplace.spark,
            partial(DeliveryRiskAnalysis.baseline, orders),
            partial(DemandAnalysis.baseline, daily_demand),
        )

    @classmethod
    def fitted(
        cls, marketplace: Marketplace, training: Training = Training()
    ) -> DecisionAnalysis:
        """Build the analysis with boosted trees, fitting each model once."""
        orders, daily_demand = stage_orders_and_demand(marketplace, CLASSIFIER_COLUMNS)
        return cls._from_branches(
            marketplace.spark,
            partial(DeliveryRiskAnalysis.fitted, orders, training),
            partial(DemandAnalysis.fitted, daily_demand, training),
        )

    @classmethod
    def refreshed(
        cls, marketplace: Marketplace, saved_build: SavedBuild
    ) -> DecisionAnalysis:
        """Rescore with a saved build's models, encodings and medians, keeping its metrics and importances."""
        medians = saved_build.delivery.line_medians
        orders, daily_demand = stage_orders_and_demand(
            marketplace, CLASSIFIER_COLUMNS, medians
        )
        decisions = cls._from_branches(
            marketplace.spark,
            partial(DeliveryRiskAnalysis, orders.rows, saved_build.delivery),
            partial(DemandAnalysis.refreshed, daily_demand, saved_build),
        )
        return replace(decisions, saved=saved_build)

    @classmethod
    def _from_branches(
        cls,
        spark: SparkSession,
        build_delivery_analysis: Callable[[], DeliveryRiskAnalysis],
        build_demand_analysis: Callable[[], DemandAnalysis],
    ) -> DecisionAnalysis:
        """Run both branches in parallel, up to the state scorecard and forecast that are joined downstream."""

        def run_delivery_branch() -> tuple[DeliveryRiskAnalysis, DataFrame]:
            analysis = build_delivery_analysis()
            return analysis, analysis.states

        def run_demand_branch() -> tuple[DemandAnalysis, DataFrame]:
            analysis = build_demand_analysis()
            return analysis, analysis.forecast

        delivery, demand = run_in_parallel(
            spark, run_delivery_branch, run_demand_branch
        )
        return cls(*delivery, *demand)

    @property
    def spark(self) -> SparkSession:
        return self.states.sparkSession

    def lanes(self) -> DataFrame:
        return join_lane_context(
            sum_over_horizon(self.forecast), self.demand.series, self.states
        )

    @cached_property
    def exposure(self) -> DataFrame:
        return score_exposure(stage(with_revenue_at_risk(self.lanes()), "lanes"))

    @cached_property
    def grid(self) -> DataFrame:
        return scenarios.apply_scenarios(self.exposure, self.states)

    def queue(self) -> DataFrame:
        return build_action_queue(self.exposure, self.delivery.scored, self.grid)

    def metrics(self) -> DataFrame:
        if self.saved:
            return self.saved.metrics
        return evaluation.combine_metrics(
            self.demand.metrics(), self.delivery.metrics()
        )

    def importance(self) -> DataFrame:
        if self.saved:
            return self.saved.importance
        importances = run_in_parallel(
            self.spark, self.demand.importance, self.delivery.importance
        )
        return combine_importances(*importances)

    def kpis(
        self, metrics: DataFrame, labels: BuildLabels = BuildLabels()
    ) -> DataFrame:
        return summarise_kpis(
            self.exposure, self.delivery.scored, self.grid, metrics, labels
        )

    def products(self, labels: BuildLabels = BuildLabels()) -> Products:
        """Build all ten data products, staging the small ones because the dashboard document also reads them."""

        def stage_summaries() -> tuple[DataFrame, DataFrame, DataFrame]:
            metrics, queue = run_in_parallel(
                self.spark,
                lambda: stage(self.metrics(), "metrics"),
                lambda: stage(self.queue(), "queue"),
            )
            return metrics, queue, stage(self.kpis(metrics, labels), "kpis")

        (metrics, queue, kpis), importance = run_in_parallel(
            self.spark, stage_summaries, lambda: stage(self.importance(), "importance")
        )
        return Products(
            demand_forecast=self.forecast,
            inventory_exposure_recommendations=self.exposure,
            delivery_risk_predictions=self.delivery.predictions(),
            seller_risk_summary=self.delivery.sellers(),
            state_delivery_summary=self.states,
            what_if_scenarios=self.grid,
            executive_kpis=kpis,
            decision_action_queue=queue,
            model_metrics=metrics,
            feature_importance=importance,
        )


def build_top_series_panel(
    daily_demand: DataFrame, series_count: int | None = TOP_SERIES_COUNT
) -> Panel:
    """Build a panel of the top `series_count` series in the staged daily demand, or all series if None."""
    if series_count is not None:
        daily_demand = stage(
            filter_to_top_series(daily_demand, series_count), "leading-demand"
        )
    return Panel.spanning(daily_demand)


def train_demand(panel: Panel, training: Training) -> tuple[DemandRegressor, DataFrame]:
    """Train the demand regressor and return it with the staged feature matrix for both splits."""
    validate_training_history(panel)
    dictionary = build_dictionary(panel.daily, SERIES)
    feature_matrix = stage(build_demand_matrix(panel, dictionary), "demand-features")
    model = DemandRegressor.fit(
        feature_matrix, dictionary, training.demand, training.consistent_features
    )
    return model, feature_matrix


def load_or_train_classifier(
    spark: SparkSession, folder: str, model_dir: str, training: Training = Training()
) -> LateDeliveryClassifier:
    """Load the classifier from `model_dir`. If none exists, train one on `folder` and save it first."""
    if not LateDeliveryClassifier.is_saved(spark, model_dir):
        fitted_delivery(spark, folder, training).model.save(model_dir)
    return LateDeliveryClassifier.load(spark, model_dir)


def baseline_delivery(
    spark: SparkSession, folder: str, *extra_columns: str
) -> DeliveryRiskAnalysis:
    """Run only the baseline delivery branch, staging orders with the model inputs plus `extra_columns`."""
    marketplace = read_delivered(spark, folder)
    return DeliveryRiskAnalysis.baseline(
        stage_orders(marketplace, [*BASELINE_COLUMNS, *extra_columns])
    )


def fitted_delivery(
    spark: SparkSession, folder: str, training: Training
) -> DeliveryRiskAnalysis:
    """Run only the delivery branch, using boosted trees."""
    marketplace = read_delivered(spark, folder)
    return DeliveryRiskAnalysis.fitted(
        stage_orders(marketplace, CLASSIFIER_COLUMNS), training
    )


def baseline_demand(spark: SparkSession, folder: str) -> DemandAnalysis:
    """Run only the baseline demand branch."""
    return DemandAnalysis.baseline(stage_daily_demand(read_delivered(spark, folder)))


def fitted_demand(
    spark: SparkSession, folder: str, training: Training
) -> DemandAnalysis:
    """Run only the demand branch, using boosted trees."""
    return DemandAnalysis.fitted(
        stage_daily_demand(read_delivered(spark, folder)), training
    )


def baseline_decisions(
    spark: SparkSession, folder: str, *extra_columns: str
) -> DecisionAnalysis:
    """Run both baseline branches, staging orders with the state scorecard inputs plus `extra_columns`."""
    return DecisionAnalysis.baseline(read_delivered(spark, folder), extra_columns)
