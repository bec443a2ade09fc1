"""Order fact table: aggregates order lines to order grain and derives order-level features."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hour,
    isnull,
    lit,
    log1p,
    mode,
    month,
    struct,
    weekday,
    when,
    zeroifnull,
)

from lanecast.columns import CATEGORY, LATE, PURCHASED
from lanecast.functions.numeric import clip_lower, safe_ratio
from lanecast.functions.times import weekend_flag
from lanecast.operators.lines import (
    DURATION_COLUMNS,
    MEASUREMENT_COLUMNS,
    TIMESTAMP_COLUMNS,
    get_complete_items,
    build_delivered_lines,
    build_deliveries,
    impute_measurements,
)
from lanecast.sources.marketplace import Marketplace

MONEY_COLUMNS = ("total_price", "total_freight")

_NULL_ITEM_NUMBER_SENTINEL = 2**31
_CUSTOMER_LOCATION_COLUMNS = ("customer_state", "customer_city")
# Columns that are independent of an order's items, provided it has at least one.
_ORDER_LEVEL_COLUMNS = frozenset(
    (*TIMESTAMP_COLUMNS, *_CUSTOMER_LOCATION_COLUMNS, LATE, *DURATION_COLUMNS)
)


class _AggregationRule(NamedTuple):
    """The aggregate function and input line columns that produce an order column."""

    aggregate: Callable[..., Column]
    inputs: Sequence[str]


def _first_seller_value(item_number: str, seller: str, column: str) -> Column:
    """Return the first non-null value, ordered by item number (nulls last), seller, then value."""
    rank = coalesce(item_number, lit(_NULL_ITEM_NUMBER_SENTINEL))
    candidate = struct(rank.alias("rank"), seller, col(column).alias("value"))
    return F.min(when(col(column).isNotNull(), candidate))["value"]


def _most_frequent(column: str) -> Column:
    """Return the mode, breaking ties by the smallest value."""
    return mode(column, deterministic=True)


# The join pairs every item with every version of its order, so for order and customer columns
# the minimum over the first item's lines equals the minimum over all lines.
_ROLLUP = {
    **{
        name: _AggregationRule(F.min, [name])
        for name in (*TIMESTAMP_COLUMNS, *_CUSTOMER_LOCATION_COLUMNS)
    },
    **{
        name: _AggregationRule(
            _first_seller_value, ["order_item_id", "seller_id", name]
        )
        for name in ("seller_id", "seller_state", "seller_city")
    },
    CATEGORY: _AggregationRule(_most_frequent, [CATEGORY]),
    "item_count": _AggregationRule(F.max, ["order_item_id"]),
    "total_price": _AggregationRule(F.sum, ["price"]),
    "total_freight": _AggregationRule(F.sum, ["freight_value"]),
    "avg_item_price": _AggregationRule(avg, ["price"]),
    **{name: _AggregationRule(avg, [name]) for name in MEASUREMENT_COLUMNS},
    LATE: _AggregationRule(F.max, [LATE]),
    **{name: _AggregationRule(F.min, [name]) for name in DURATION_COLUMNS},
}
ORDER_COLUMNS = tuple(_ROLLUP)


def roll_up_orders(
    lines_df: DataFrame,
    columns: Iterable[str] = ORDER_COLUMNS,
    keys: Sequence[str] = ("order_id",),
    further: Iterable[Column] = (),
) -> DataFrame:
    """Aggregate lines to one row per order with `columns`, followed by any `further` aggregates.

    A multi-seller order is attributed entirely to its first seller, and `item_count` is the highest
    item number. Every aggregate combines map-side, so this scales to orders of any size.
    """
    rules = {name: _ROLLUP[name] for name in columns}
    return lines_df.groupBy(*keys).agg(
        *(rule.aggregate(*rule.inputs).alias(name) for name, rule in rules.items()),
        *further,
    )


def measurement_aggregates() -> list[Column]:
    """Return the pre-imputation line aggregates that `with_mean_measurements` requires."""
    return [
        count("*").alias("_lines"),
        *(
            count_if(isnull(name)).alias(f"_missing_{name}")
            for name in MEASUREMENT_COLUMNS
        ),
        *(
            F.sum(clip_lower(zeroifnull(name), 0)).alias(f"_known_{name}")
            for name in MEASUREMENT_COLUMNS
        ),
    ]


def with_mean_measurements(
    aggregated_df: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    """Add each order's mean measurements, computed from its `measurement_aggregates` columns.

    Equivalent to averaging the order's lines after `impute_measurements`.
    """

    def compute_mean(name: str) -> Column:
        null_count = col(f"_missing_{name}")
        imputed_sum = when(null_count > 0, null_count * col(name)).otherwise(0.0)
        return (col(f"_known_{name}") + imputed_sum) / col("_lines")

    placeholder_df = aggregated_df.withColumns(
        {name: lit(None).cast("double") for name in MEASUREMENT_COLUMNS}
    )
    return impute_measurements(placeholder_df, medians).withColumns(
        {name: compute_mean(name) for name in MEASUREMENT_COLUMNS}
    )


def roll_up_delivered_orders(
    marketplace: Marketplace, columns: Collection[str]
) -> DataFrame:
    """Aggregate delivered lines to order grain. `columns` must not include weight or volume.

    If only order-level columns are requested, the line join is skipped: items are used only to
    filter out orders without any, and the products table is not read.
    """
    if _ORDER_LEVEL_COLUMNS.issuperset(columns):
        orders_with_items_df = (
            get_complete_items(marketplace).select("order_id").distinct()
        )
        return roll_up_orders(build_deliveries(marketplace), columns).join(
            orders_with_items_df, "order_id"
        )
    return roll_up_orders(build_delivered_lines(marketplace), columns)


def rollup_inputs(columns: Iterable[str]) -> set[str]:
    """Return the line columns required to compute the given order columns."""
    return {"order_id"}.union(*(_ROLLUP[name].inputs for name in columns))


def with_order_features(orders_df: DataFrame) -> DataFrame:
    """Add the freight ratio, log amounts, purchase date and time features, and cross-state flag."""
    purchase_ts = col(PURCHASED)
    purchase_date = purchase_ts.cast("date")
    return orders_df.withColumns(
        {
            "freight_ratio": safe_ratio(col("total_freight"), col("total_price")),
            "price_log": log1p("total_price"),
            "freight_log": log1p("total_freight"),
            "purchase_month": month(purchase_date),
            "purchase_day_of_week": weekday(purchase_date),
            "purchase_hour": hour(purchase_ts),
            "is_weekend_purchase": weekend_flag(purchase_date),
            "is_cross_state": (col("seller_state") != col("customer_state")).cast(
                "int"
            ),
        }
    )
