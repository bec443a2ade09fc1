"""Order-line fact table: one row per unit sold, with its order, customer, seller and product.

Inputs are not deduplicated, so a duplicate join key in any table fans out the matching lines.
Joins have no broadcast hints because every table except translations grows with the marketplace.
Spark broadcasts a table when it is small enough, and otherwise shuffles and splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from lanecast.columns import APPROVED, CATEGORY, DELIVERED, LATE, PROMISED, PURCHASED
from lanecast.functions.numeric import clip_lower, safe_ratio
from lanecast.functions.times import days_between, hours_between
from lanecast.operators.joins import (
    deduplicate_with_counts,
    skew_safe_left_join,
    left_join_counted,
)
from lanecast.operators.quantiles import exact_medians
from lanecast.sources.marketplace import ITEMS, Marketplace

UNKNOWN_CATEGORY = "unknown"
DELIVERED_STATUS = "delivered"
OPEN_STATUSES = ("created", "approved", "shipped")

TIMESTAMP_COLUMNS = (PURCHASED, APPROVED, DELIVERED, PROMISED)
LOCATION_COLUMNS = ("customer_state", "customer_city", "seller_state", "seller_city")
MEASUREMENT_COLUMNS = ("product_weight_g", "volume_cm3")
DURATION_COLUMNS = (
    "promised_lead_days",
    "approval_lag_hours",
    "actual_delivery_days",
    "delivery_slip_days",
)

# Required columns of a delivered line and their rejection reasons. The first null is reported.
_NULL_REJECTION_REASONS = {
    PURCHASED: "no_purchase_time",
    DELIVERED: "no_delivery_time",
    PROMISED: "no_estimate",
    "customer_state": "no_customer_state",
    "seller_state": "no_seller_state",
    "price": "no_price",
    "freight_value": "no_freight",
}


def build_product_dimension(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return each product's English category, weight and volume.

    Volume is 0 if the length, height or width is null.
    """
    translated = _select_product_measurements(products).join(
        translations, "product_category_name", "left"
    )
    return translated.select("product_id", _category_or_unknown(), *MEASUREMENT_COLUMNS)


def join_lines(market: Marketplace) -> DataFrame:
    """Return a line for every item with a matching order, regardless of status or null values."""
    orders = skew_safe_left_join(market.orders, market.customers, "customer_id")
    items = skew_safe_left_join(market.items, market.sellers, "seller_id")
    return _select_line_columns(_join_products(items, market).join(orders, "order_id"))


def get_complete_items(market: Marketplace) -> DataFrame:
    """Return items with a non-null price, freight charge and seller state."""
    sellers = market.sellers.filter(col("seller_state").isNotNull())
    return _drop_nulls(market.items, ["price", "freight_value"]).join(
        sellers, "seller_id"
    )


def build_deliveries(market: Marketplace) -> DataFrame:
    """Return complete delivered orders with customer details, timing columns and the late label."""
    return _with_timing(_get_delivered_orders(market))


def build_delivered_lines(
    market: Marketplace, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the complete lines of delivered orders with timing columns and the late label.

    Weight and volume are not imputed. `extra_cols` lists additional order columns to keep.
    """
    # Join orders last so item rows stay narrow in the earlier shuffles and a downstream
    # aggregation by order needs no extra shuffle.
    items = _join_products(get_complete_items(market), market)
    return _enrich_lines(
        items.join(_get_delivered_orders(market), "order_id"), extra_cols
    )


def build_open_lines(market: Marketplace, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return open order lines that are complete apart from delivery time, with timing columns."""
    # Few orders are open, so join orders first to reduce the input to the product join.
    orders = _get_complete_orders(market, OPEN_STATUSES, [PURCHASED, PROMISED])
    lines = get_complete_items(market).join(orders, "order_id")
    return _enrich_lines(_join_products(lines, market), extra_cols)


def prepare_orders_for_validation(market: Marketplace) -> DataFrame:
    """Return the order and customer columns `validate_lines` needs, deduplicated with counts.

    The result does not depend on the items table.
    """
    orders = skew_safe_left_join(market.orders, market.customers, "customer_id")
    columns = (
        "order_id",
        "order_status",
        *TIMESTAMP_COLUMNS,
        "customer_state",
        "customer_city",
    )
    return deduplicate_with_counts(orders.select(*columns))


def validate_lines(
    market: Marketplace, prepared_orders: DataFrame | None = None
) -> DataFrame:
    """Return all lines and orphan items with a rejection `reason`, null for valid delivered lines.

    Pass the staged output of `prepare_orders_for_validation` as `prepared_orders` to reuse the
    order-customer join across several sets of items.
    """
    match_flag = {"_has_order": lit(True)}
    if prepared_orders is None:
        lines = skew_safe_left_join(
            market.items, market.orders.withColumns(match_flag), "order_id"
        )
        lines = skew_safe_left_join(lines, market.customers, "customer_id")
    else:
        lines = left_join_counted(
            market.items, prepared_orders.withColumns(match_flag), "order_id"
        )
    # Orphan items must appear only once, so duplicate seller or product keys must not fan them out.
    has_order = col("_has_order").isNotNull()
    for key, dim in (
        ("seller_id", market.sellers),
        ("product_id", _select_product_measurements(market.products)),
    ):
        condition = (col(key) == col("_key")) & has_order
        lines = skew_safe_left_join(
            lines, dim.withColumnRenamed(key, "_key"), condition
        ).drop("_key")
    lines = lines.join(market.translations, "product_category_name", "left")

    reason = when(~has_order, "no_order")
    reason = reason.when(
        ~col("order_status").eqNullSafe(DELIVERED_STATUS), "not_delivered"
    )
    for column, reason_code in _NULL_REJECTION_REASONS.items():
        reason = reason.when(col(column).isNull(), reason_code)
    return _enrich_lines(lines.withColumn("reason", reason), ["reason"])


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the item columns and rejection reason of each line excluded from the fact table."""
    return validated_lines.filter(col("reason").isNotNull()).select(
        *ITEMS.parsers, "reason"
    )


def compute_measurement_medians(lines: DataFrame) -> dict[str, float | None]:
    """Compute the exact median weight and volume of staged lines."""
    return exact_medians(lines, {name: col(name) for name in MEASUREMENT_COLUMNS})


def impute_measurements(
    lines: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    """Impute null weights and volumes with their medians, then clip negative values to 0."""
    return lines.withColumns(
        {
            name: clip_lower(coalesce(name, lit(median)), 0)
            for name, median in medians.items()
        }
    )


def _select_product_measurements(products: DataFrame) -> DataFrame:
    length, height, width = (
        coalesce(f"product_{side}_cm", lit(0.0))
        for side in ("length", "height", "width")
    )
    volume = (length * height * width).alias("volume_cm3")
    return products.select(
        "product_id", "product_category_name", "product_weight_g", volume
    )


def _join_products(lines: DataFrame, market: Marketplace) -> DataFrame:
    # Spark has size statistics for each table but not for their join, so joining them one at a
    # time lets it broadcast a small products table before shuffling the lines.
    joined = skew_safe_left_join(
        lines, _select_product_measurements(market.products), "product_id"
    )
    return joined.join(market.translations, "product_category_name", "left")


def _get_delivered_orders(market: Marketplace) -> DataFrame:
    return _get_complete_orders(
        market, [DELIVERED_STATUS], [PURCHASED, DELIVERED, PROMISED]
    )


def _get_complete_orders(
    market: Marketplace, statuses: Sequence[str], required_timestamps: Sequence[str]
) -> DataFrame:
    orders = market.orders.filter(col("order_status").isin(*statuses))
    customers = market.customers.filter(col("customer_state").isNotNull())
    return _drop_nulls(orders, required_timestamps).join(customers, "customer_id")


def _drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the parsed `columns`."""
    # Spark would push a plain filter below the parsing projection and parse every value twice.
    # Emitting the columns from a generator (`inline`) blocks that predicate pushdown.
    other_cols = [column for column in df.columns if column not in columns]
    return df.select(*other_cols, inline(array(struct(*columns)))).dropna(
        subset=columns
    )


def _select_line_columns(
    joined: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    order_cols = ("order_status", *TIMESTAMP_COLUMNS, *LOCATION_COLUMNS)
    product_cols = (_category_or_unknown(), *MEASUREMENT_COLUMNS)
    return joined.select(*ITEMS.parsers, *order_cols, *product_cols, *extra_cols)


def _enrich_lines(joined: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    lines = _with_timing(_select_line_columns(joined, extra_cols).drop("order_status"))
    return lines.withColumn(
        "freight_ratio", safe_ratio(col("freight_value"), col("price"))
    )


def _with_timing(df: DataFrame) -> DataFrame:
    purchased, approved, delivered, promised = map(col, TIMESTAMP_COLUMNS)
    lead_days = greatest(days_between(purchased, promised), lit(1.0))
    lag_hours = greatest(hours_between(purchased, approved), lit(0.0))
    return df.withColumns(
        {
            LATE: (delivered > promised).cast("int"),
            "purchase_date": purchased.cast("date"),
            "promised_lead_days": lead_days,
            "approval_lag_hours": when(approved.isNotNull(), lag_hours),
            "actual_delivery_days": days_between(purchased, delivered),
            "delivery_slip_days": days_between(promised, delivered),
        }
    )


def _category_or_unknown() -> Column:
    return coalesce(CATEGORY, lit(UNKNOWN_CATEGORY)).alias(CATEGORY)
