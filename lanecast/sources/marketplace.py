"""Schemas for the six marketplace exports, and readers that parse them into typed tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lanecast.functions.parsing import (
    parse_integer,
    parse_number,
    parse_text,
    parse_time,
)
from lanecast.session import prepare_for_joins
from lanecast.sources import filesystem
from lanecast.sources.csv_files import read_csv, write_csv
from lanecast.workspace import estimated_bytes, run_in_parallel


@dataclass(frozen=True)
class Export:
    """An exported table's name and a parser for each column that the jobs require."""

    name: str
    parsers: Mapping[str, Callable[[Column], Column]]

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.parsers)

    def path(self, folder: str, file_format: str) -> str:
        return filesystem.join(folder, f"{self.name}.{file_format}")

    def read_text(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the required columns of the Parquet table in `folder` as raw strings."""
        return spark.read.schema(self.text_schema).parquet(self.path(folder, "parquet"))

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return self.typed(self.read_text(spark, folder))

    def typed(self, raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Parse the required columns by name and append `passthrough_columns`, keeping all rows."""
        return raw_df.select(*self._parsed, *passthrough_columns)

    @cached_property
    def _parsed(self) -> list[Column]:
        return [
            parse(col(column)).alias(column) for column, parse in self.parsers.items()
        ]


ORDERS = Export(
    "market_orders",
    {
        "order_id": parse_text,
        "customer_id": parse_text,
        "order_status": parse_text,
        "order_purchase_timestamp": parse_time,
        "order_approved_at": parse_time,
        "order_delivered_carrier_date": parse_time,
        "order_delivered_customer_date": parse_time,
        "order_estimated_delivery_date": parse_time,
    },
)
ITEMS = Export(
    "order_items",
    {
        "order_id": parse_text,
        "order_item_id": parse_integer,
        "product_id": parse_text,
        "seller_id": parse_text,
        "price": parse_number,
        "freight_value": parse_number,
    },
)
CUSTOMERS = Export(
    "market_customers",
    {
        "customer_id": parse_text,
        "customer_state": parse_text,
        "customer_city": parse_text,
    },
)
SELLERS = Export(
    "sellers",
    {"seller_id": parse_text, "seller_state": parse_text, "seller_city": parse_text},
)
PRODUCTS = Export(
    "products",
    {
        "product_id": parse_text,
        "product_category_name": parse_text,
        "product_weight_g": parse_number,
        "product_length_cm": parse_number,
        "product_height_cm": parse_number,
        "product_width_cm": parse_number,
    },
)
TRANSLATIONS = Export(
    "category_translation",
    {"product_category_name": parse_text, "product_category_name_english": parse_text},
)
EXPORTS = (ORDERS, ITEMS, CUSTOMERS, SELLERS, PRODUCTS, TRANSLATIONS)


@dataclass(frozen=True)
class Marketplace:
    """The six typed tables, in the order of `EXPORTS`. Key constraints are not enforced."""

    orders: DataFrame
    items: DataFrame
    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    translations: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by export name."""
        return {export.name: df for export, df in zip(EXPORTS, vars(self).values())}


def read_marketplace(
    spark: SparkSession, folder: str, statuses: Sequence[str] = ()
) -> Marketplace:
    """Read the six `<name>.parquet` tables in `folder`.

    If `statuses` is given, only orders with one of those statuses are read. This filter is pushed
    down to the Parquet reader, unlike a later filter on the parsed column.
    """
    orders_df, *other_dfs = (export.read_text(spark, folder) for export in EXPORTS)
    if statuses:
        orders_df = orders_df.filter(col("order_status").isin(*statuses))
    return _build_marketplace(spark, [orders_df, *other_dfs])


def find_csv_exports(
    spark: SparkSession, folder: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the path of each export in `folder`, either a file or a folder of part files.

    File names default to `<name>.csv` and can be overridden per export in `file_names`. Missing
    exports are reported together in a single `FileNotFoundError`.
    """
    names = {export.name: f"{export.name}.csv" for export in EXPORTS} | dict(
        file_names or {}
    )
    paths = {
        export.name: filesystem.join(folder, names[export.name]) for export in EXPORTS
    }
    missing_paths = [
        path for path in paths.values() if not filesystem.exists(spark, path)
    ]
    if missing_paths:
        raise FileNotFoundError(
            f"Marketplace exports not found: {', '.join(missing_paths)}"
        )
    return paths


def read_marketplace_csv(
    spark: SparkSession, folder: str, file_names: Mapping[str, str] | None = None
) -> Marketplace:
    """Read the six CSV exports located by `find_csv_exports`.

    Columns are matched by header name, and all missing columns are reported in a single error. A
    file with a ragged record is rejected; use `lanecast.sources.screening` to quarantine those
    records first.
    """
    paths = find_csv_exports(spark, folder, file_names).values()
    raw_dfs = run_in_parallel(
        spark, *(partial(read_csv, spark, path) for path in paths)
    )
    missing_columns = [
        f"{export.name}.{column}"
        for export, raw_df in zip(EXPORTS, raw_dfs)
        for column in export.parsers
        if column not in map(str.lower, raw_df.columns)
    ]
    if missing_columns:
        raise ValueError(
            f"Columns not found in the exports: {', '.join(missing_columns)}"
        )
    return _build_marketplace(spark, raw_dfs)


def export_marketplace_csv(
    spark: SparkSession, parquet_folder: str, csv_folder: str
) -> None:
    """Export the six Parquet tables to CSV, preserving all columns and values."""

    def convert_to_csv(export: Export) -> None:
        df = spark.read.parquet(export.path(parquet_folder, "parquet"))
        write_csv(df, export.path(csv_folder, "csv"))

    run_in_parallel(spark, *(partial(convert_to_csv, export) for export in EXPORTS))


def _build_marketplace(
    spark: SparkSession, raw_dfs: Sequence[DataFrame]
) -> Marketplace:
    prepare_for_joins(spark, sum(map(estimated_bytes, raw_dfs)))
    return Marketplace(
        *(export.typed(raw_df) for export, raw_df in zip(EXPORTS, raw_dfs))
    )
