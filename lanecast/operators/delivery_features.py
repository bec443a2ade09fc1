"""Order features for the late-delivery classifier. None depend on the delivery outcome."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lanecast.columns import CATEGORY
from lanecast.functions.numeric import fill_non_finite
from lanecast.operators.encoding import build_dictionary, with_codes
from lanecast.operators.orders import with_order_features
from lanecast.operators.quantiles import exact_medians
from lanecast.workspace import run_in_parallel

CODED_COLUMNS = ("customer_state", "seller_state", CATEGORY)
CODE_FEATURES = tuple(f"{column}_code" for column in CODED_COLUMNS)
# Features that can be missing or overflow.
AMOUNT_FEATURES = (
    "item_count",
    "total_price",
    "total_freight",
    "avg_item_price",
    "freight_ratio",
    "price_log",
    "freight_log",
    "product_weight_g",
    "volume_cm3",
    "promised_lead_days",
    "approval_lag_hours",
)
PURCHASE_FEATURES = (
    "purchase_month",
    "purchase_day_of_week",
    "purchase_hour",
    "is_weekend_purchase",
    "is_cross_state",
)
DELIVERY_FEATURES = (*AMOUNT_FEATURES, *PURCHASE_FEATURES, *CODE_FEATURES)


@dataclass(frozen=True)
class OrderFeatureEncoder:
    """Builds non-null `DELIVERY_FEATURES` using dictionary encoding and median imputation."""

    dictionary: DataFrame
    medians: Mapping[str, float]

    @classmethod
    def fit(cls, orders: DataFrame) -> OrderFeatureEncoder:
        """Fit the encoder on staged orders. Labels are not used, so both splits can be included."""
        amounts = {
            name: fill_non_finite(col(name).cast("double"), None)
            for name in AMOUNT_FEATURES
        }
        dictionary, medians = run_in_parallel(
            orders.sparkSession,
            lambda: build_dictionary(orders, CODED_COLUMNS),
            lambda: exact_medians(with_order_features(orders), amounts),
        )
        return cls(
            dictionary, {name: median or 0.0 for name, median in medians.items()}
        )

    def encode(self, orders: DataFrame, *extra_columns: str | Column) -> DataFrame:
        """Return `order_id` and the features of each order, followed by `extra_columns`."""
        imputed_amounts = (
            fill_non_finite(col(name).cast("double"), self.medians[name]).alias(name)
            for name in AMOUNT_FEATURES
        )
        encoded = with_codes(
            with_order_features(orders), self.dictionary, CODED_COLUMNS
        )
        return encoded.select(
            "order_id",
            *imputed_amounts,
            *PURCHASE_FEATURES,
            *CODE_FEATURES,
            *extra_columns,
        )
