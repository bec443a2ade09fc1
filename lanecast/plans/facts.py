"""Build typed tables, the order-line fact table and data quality reports from raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanecast.operators import lines, profiling
from lanecast.operators.reshaping import union_by_name
from lanecast.plans.staging import read_delivered
from lanecast.sources.marketplace import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    TRANSLATIONS,
    export_marketplace_csv,
    read_marketplace,
    read_marketplace_csv,
)
from lanecast.workspace import result_folder, staged_briefly


def typed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read all orders and parse their five lifecycle timestamps.

    Values that are not valid `YYYY-MM-DD HH:MM:SS` timestamps become null, so a malformed field
    neither fails the build nor drops the row. Duplicate rows are kept.
    """
    return ORDERS.read(spark, folder)


def typed_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read all order items and parse their item number, price and freight.

    Each row is one unit sold. Values that are not finite decimal numbers become null; for example,
    '12,50' is not interpreted as 12.5.
    """
    return ITEMS.read(spark, folder)


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with English category name, weight and volume.

    Untranslated categories default to 'unknown' so that their sales still count as demand.
    """
    return lines.build_product_dimension(
        PRODUCTS.read(spark, folder), TRANSLATIONS.read(spark, folder)
    )


def joined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Join each unit sold to its order, customer, seller and product, regardless of order status.

    This is the denormalized table for ad hoc analysis. An unmatched customer, seller or product
    yields nulls; only items with no matching order are dropped.
    """
    return lines.join_lines(read_marketplace(spark, folder))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete delivered order lines with the late label, timings and imputed measurements.

    These rows are the input to both models. A line is late if it arrived after its promised time.
    Missing weights and volumes are imputed with the median across lines.
    """
    delivered_df = lines.build_delivered_lines(read_delivered(spark, folder))
    with staged_briefly(
        spark, delivered_df.select(*lines.MEASUREMENT_COLUMNS), "measures"
    ) as measurements_df:
        return lines.impute_measurements(
            delivered_df, lines.compute_measurement_medians(measurements_df)
        )


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines excluded from `order_lines`, each with its first matching rejection reason.

    Use this to reconcile the exports with the published products and to show upstream owners which
    rows to fix.
    """
    return lines.get_rejected_lines(
        lines.validate_lines(read_marketplace(spark, folder))
    )


def coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing, malformed and parsed values in each timestamp and numeric column.

    Parsing never raises, so use this report to detect changes in the export format.
    """
    return union_by_name(
        profiling.count_coercions(export, export.read_text(spark, folder))
        for export in (ORDERS, ITEMS, PRODUCTS)
    )


def key_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that each of the five joins drops or duplicates.

    Key constraints are not enforced, so overlapping exports silently inflate revenue. The counts
    are computed without running the joins, so this is safe regardless of join fan-out.
    """
    return profiling.audit_keys(read_marketplace(spark, folder))


def load_marketplace_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Export the six tables to CSV, read them back and profile every column.

    The counts and string lengths show whether the round trip preserved rows, quotes, line breaks
    and padding.
    """
    export_dir = result_folder(spark, output_dir, "exports")
    export_marketplace_csv(spark, folder, export_dir)
    return profiling.profile_columns(read_marketplace_csv(spark, export_dir).tables())
