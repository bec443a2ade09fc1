"""Baseline and gradient-boosted models that forecast daily units per series from recent sales."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_repeat,
    col,
    element_at,
    greatest,
    lit,
    sequence,
    transform,
    when,
)

from lanecast.columns import DEMAND_MODEL, SERIES
from lanecast.functions.numeric import array_sum, tail_mean
from lanecast.models import versions
from lanecast.models.boosting import (
    FEATURES_COLUMN,
    BoostingParams,
    feature_vector,
    get_used_features,
)
from lanecast.models.stopping import TrainingSummary
from lanecast.models.training import train
from lanecast.operators.demand import Panel
from lanecast.operators.demand_features import (
    DEMAND_FEATURES,
    HOLDOUT_DAYS,
    WARM_UP_DAYS,
)
from lanecast.operators.encoding import with_codes
from lanecast.operators.forecast import HORIZON_DAYS, forecast_recursively
from lanecast.operators.importance import ModelTask, negative_error_by_variant
from lanecast.operators.splits import training_rows

DEMAND_TASK = ModelTask(
    DEMAND_MODEL,
    ["series_id", "date"],
    DEMAND_FEATURES,
    "units_sold",
    negative_error_by_variant,
)
DEMAND_BOOSTING = BoostingParams(
    learning_rate=0.075, max_trees=130, min_rows_per_leaf=32, l2=0.04
)

MIN_TRAINING_PANEL_DAYS = WARM_UP_DAYS + 1 + HOLDOUT_DAYS


class TrailingAverageBaseline:
    """Fixed weighted average of the 28-day rolling mean, 7-day rolling mean and 7-day lag."""

    inputs = {name: name for name in ("rolling_mean_28", "rolling_mean_7", "lag_7")}

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self._blend(*map(col, self.inputs)))

    def forecast(self, history_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
        """Forecast `future_units` recursively from `units` alone, using one `aggregate` per row."""

        def append_next_day(units: Column, _day: Column) -> Column:
            features = (
                tail_mean(units, 28),
                tail_mean(units, 7),
                element_at(units, -7),
            )
            return array_append(units, self._blend(*features))

        days = sequence(lit(1), lit(horizon))
        extended_units = aggregate(
            days, col("units").cast("array<double>"), append_next_day
        )
        # Skip the recursion for series with no recent sales, which are common at a fine grain.
        zero_if_inactive = when(
            array_max("units") == 0, array_repeat(lit(0.0), horizon)
        )
        future_units = zero_if_inactive.otherwise(
            F.slice(extended_units, -horizon, horizon)
        )
        return history_df.withColumn("future_units", future_units)

    def horizon_weights(self, spark: SparkSession) -> list[float]:
        """Return each past day's per-unit contribution to the forecast total, most recent first.

        Sales are non-negative, so the forecast is linear in them and its total is a weighted sum.
        """
        lags = sequence(lit(WARM_UP_DAYS - 1), lit(0))
        impulse = transform(lags, lambda lag: (lag == col("id")).cast("double"))
        forecasts = self.forecast(
            spark.range(0, WARM_UP_DAYS, 1, 1).withColumn("units", impulse)
        )
        totals = forecasts.select("id", array_sum(col("future_units"))).collect()
        return [total for _, total in sorted(totals)]

    @staticmethod
    def _blend(mean_28: Column, mean_7: Column, lag_7: Column) -> Column:
        return greatest(0.5 * mean_28 + 0.3 * mean_7 + 0.2 * lag_7, lit(0.0))


@dataclass(frozen=True)
class DemandRegressor:
    """Global gradient-boosted regressor for all series, with encoded series keys as features."""

    dictionary: DataFrame
    trees: GBTRegressionModel
    consistent_features: bool = False
    progress: TrainingSummary | None = None

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        dictionary: DataFrame,
        params: BoostingParams = DEMAND_BOOSTING,
        consistent_features: bool = False,
    ) -> DemandRegressor:
        """Fit on the training split of a staged feature matrix encoded with `dictionary`."""
        model, summary = train(
            GBTRegressionModel, training_rows(features_df), DEMAND_TASK, params
        )
        return cls(dictionary, model, consistent_features, summary)

    @property
    def inputs(self) -> dict[str, str]:
        return get_used_features(self.trees, DEMAND_FEATURES)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, which may be negative."""
        return self.trees.transform(df.select("*", self._vector)).drop(FEATURES_COLUMN)

    def forecast(self, history_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
        """Add a `future_units` column with the recursive forecast for each series."""
        encoded_df = with_codes(history_df, self.dictionary, SERIES)
        return forecast_recursively(
            encoded_df, self.predict, horizon, self.consistent_features
        )

    def write(self, path: str) -> None:
        versions.write_model(
            path,
            self.trees,
            self.dictionary,
            features=DEMAND_FEATURES,
            consistent_features=self.consistent_features,
            progress=self.progress,
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DemandRegressor:
        model, codes, meta = versions.read_model(
            spark, path, GBTRegressionModel, DEMAND_FEATURES
        )
        return cls(codes, model, meta["consistent_features"], meta.get("progress"))

    @cached_property
    def _vector(self) -> Column:
        return feature_vector(DEMAND_FEATURES)


def validate_training_history(panel: Panel) -> None:
    """Raise `ValueError` if the panel has no training days left after warm-up and holdout."""
    if panel.days < MIN_TRAINING_PANEL_DAYS:
        raise ValueError(
            f"The demand model needs at least {MIN_TRAINING_PANEL_DAYS} days of history "
            f"({WARM_UP_DAYS} to warm up, 1 to train on, {HOLDOUT_DAYS} to hold out), "
            f"but there are {panel.days}"
        )
