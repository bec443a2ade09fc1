"""Baseline and gradient-boosted models that estimate an order's probability of late delivery."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, struct

from lanecast.columns import DELIVERY_MODEL, LATE, PROBABILITY
from lanecast.functions.numeric import clip_lower
from lanecast.models import versions
from lanecast.models.boosting import BoostingParams, feature_values, get_used_features
from lanecast.models.forest import Forest
from lanecast.models.nodes import extract_nodes
from lanecast.models.stopping import TrainingSummary
from lanecast.models.training import train
from lanecast.operators.delivery_features import DELIVERY_FEATURES, OrderFeatureEncoder
from lanecast.operators.importance import ModelTask, roc_auc_by_variant
from lanecast.operators.lines import impute_measurements
from lanecast.operators.orders import roll_up_orders
from lanecast.operators.scorecards import RISK_COLUMNS, with_risk
from lanecast.operators.splits import training_rows
from lanecast.workspace import run_in_parallel, stage

DELIVERY_TASK = ModelTask(
    DELIVERY_MODEL, ["order_id"], DELIVERY_FEATURES, LATE, roc_auc_by_variant
)
DELIVERY_BOOSTING = BoostingParams(
    learning_rate=0.07, max_trees=220, min_rows_per_leaf=45
)


@dataclass(frozen=True)
class PromiseBaseline:
    """Baseline that compares promised lead time with the customer state's mean delivery time.

    The odds of late delivery are 1:1 when the two are equal, and decrease with the fifth power
    of their ratio.
    """

    usual_days_by_state: DataFrame
    usual_days_elsewhere: float

    inputs = {
        "promised_lead_days": "promised_lead_days",
        "customer_state_code": "usual_days",
    }

    @classmethod
    def fit(cls, orders: DataFrame) -> PromiseBaseline:
        """Fit the baseline on the training split of the staged orders."""
        train_df = training_rows(orders)
        mean_days = clip_lower(avg("actual_delivery_days"), 1).alias("usual_days")
        state_means_df, global_mean = run_in_parallel(
            orders.sparkSession,
            lambda: stage(
                train_df.groupBy("customer_state").agg(mean_days), "usual-days"
            ),
            lambda: train_df.agg(mean_days).first()[0],
        )
        return cls(state_means_df, global_mean or 1.0)

    def prepare(self, orders: DataFrame) -> DataFrame:
        """Add the `usual_days` column for `predict`, using the global mean for unseen states."""
        joined_df = orders.join(self.usual_days_by_state, "customer_state", "left")
        return joined_df.fillna({"usual_days": self.usual_days_elsewhere})

    def predict(self, df: DataFrame) -> DataFrame:
        lead_time_ratio = col("promised_lead_days") / col("usual_days")
        return df.withColumn("prediction", 1 / (1 + F.pow(lead_time_ratio, 5)))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `usual_days` and the `RISK_COLUMNS` to the orders."""
        predictions_df = self.predict(self.prepare(orders))
        return with_risk(predictions_df.withColumnRenamed("prediction", PROBABILITY))


@dataclass(frozen=True)
class LateDeliveryClassifier:
    """Gradient-boosted classifier with the fitted preprocessing needed to score unseen orders."""

    line_medians: Mapping[str, float | None]
    encoder: OrderFeatureEncoder
    trees: GBTClassificationModel
    progress: TrainingSummary | None = None

    @classmethod
    def fit(
        cls,
        orders: DataFrame,
        line_medians: Mapping[str, float | None],
        params: BoostingParams = DELIVERY_BOOSTING,
    ) -> LateDeliveryClassifier:
        """Fit on the training split of staged orders with lines imputed from `line_medians`."""
        encoder = OrderFeatureEncoder.fit(orders)
        train_df = encoder.encode(training_rows(orders), LATE)
        model, summary = train(GBTClassificationModel, train_df, DELIVERY_TASK, params)
        model.setRawPredictionCol("").setPredictionCol("")
        return cls(line_medians, encoder, model, summary)

    @property
    def inputs(self) -> dict[str, str]:
        return get_used_features(self.trees, DELIVERY_FEATURES)

    def prepare(self, orders: DataFrame) -> DataFrame:
        """Return the encoded features and label for each order."""
        return self.encoder.encode(orders, LATE)

    @cached_property
    def forest(self) -> Forest:
        return Forest.of(
            extract_nodes(self.encoder.dictionary.sparkSession, self.trees)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        log_odds = self.forest.margin(self.feature_array())
        return df.withColumn("prediction", 1 / (1 + exp(-log_odds)))

    def feature_array(self) -> Column:
        return feature_values(DELIVERY_FEATURES)

    def shuffle_scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a scorer for all permutations of a batch (see `importance.BatchClassifier`)."""
        forest = self.forest
        indices = [DELIVERY_FEATURES.index(name) for name in self.inputs]
        return lambda x, x_perm: 1 / (
            1 + np.exp(-forest.shuffled_margins(x, x_perm, indices))
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the `RISK_COLUMNS` to the orders, preserving their original, unimputed values."""
        features_df = self.encoder.encode(orders, struct(*orders.columns).alias("own"))
        probability = col("prediction").alias(PROBABILITY)
        return with_risk(self.predict(features_df).select("own.*", probability))

    def score_open(
        self, lines: DataFrame, keys: Sequence[str] = ("order_id",)
    ) -> DataFrame:
        """Aggregate undelivered order lines by `keys` and score them without refitting."""
        orders = roll_up_orders(
            impute_measurements(lines, self.line_medians), keys=keys
        )
        detail_cols = (
            "customer_state",
            "seller_state",
            "total_price",
            "promised_lead_days",
        )
        return self.score(orders).select(*keys, *detail_cols, *RISK_COLUMNS)

    def save(self, model_dir: str) -> None:
        """Save a new version in `model_dir`. The previous one stays active until this completes."""
        self.write(versions.new_version_path(model_dir))

    def write(self, version: str) -> None:
        versions.write_model(
            version,
            self.trees,
            self.encoder.dictionary,
            features=DELIVERY_FEATURES,
            line_medians=self.line_medians,
            feature_medians=self.encoder.medians,
            progress=self.progress,
        )

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return versions.find_latest_version(spark, model_dir) is not None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LateDeliveryClassifier:
        """Load the latest model version from `model_dir`."""
        version = versions.find_latest_version(spark, model_dir)
        if version is None:
            raise FileNotFoundError(f"No model has been saved in {model_dir}")
        return cls.read(spark, version)

    @classmethod
    def read(cls, spark: SparkSession, version: str) -> LateDeliveryClassifier:
        model, dictionary, metadata = versions.read_model(
            spark, version, GBTClassificationModel, DELIVERY_FEATURES
        )
        if "late_weight" in metadata:
            raise ValueError(
                f"The model in {version} was trained with class weights; train anew"
            )
        encoder = OrderFeatureEncoder(dictionary, metadata["feature_medians"])
        return cls(metadata["line_medians"], encoder, model, metadata.get("progress"))
