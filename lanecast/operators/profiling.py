"""Data quality reports on the exports: type coercion, column profiles and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    when,
    zeroifnull,
)

from lanecast.functions.parsing import parse_text
from lanecast.operators.reshaping import union_by_name, summary_rows
from lanecast.sources.marketplace import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
    Export,
    Marketplace,
)

# Joins that build the order-line fact table, as (child, parent, join key).
FOREIGN_KEYS = (
    (ITEMS, ORDERS, "order_id"),
    (ITEMS, SELLERS, "seller_id"),
    (ITEMS, PRODUCTS, "product_id"),
    (ORDERS, CUSTOMERS, "customer_id"),
    (PRODUCTS, TRANSLATIONS, "product_category_name"),
)


def count_coercions(export: Export, raw_df: DataFrame) -> DataFrame:
    """Count missing, malformed and parsed values per timestamp or numeric column of an export."""

    def build_counts(column: str) -> dict[str, Column]:
        non_null_count = count(parse_text(col(column)))
        parsed_count = count(export.parsers[column](col(column)))
        return {
            "table_name": lit(export.name),
            "column_name": lit(column),
            "row_count": count("*"),
            "missing": count("*") - non_null_count,
            "malformed": non_null_count - parsed_count,
            "parsed": parsed_count,
        }

    coerced_columns = [
        column for column, parser in export.parsers.items() if parser is not parse_text
    ]
    return summary_rows(raw_df, *map(build_counts, coerced_columns))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return non-null and distinct counts per column, plus the total length of string columns."""

    def build_metrics(table_name: str, column: str, dtype: str) -> dict[str, Column]:
        total_length = (
            zeroifnull(F.sum(length(column))) if dtype == "string" else lit(None)
        )
        return {
            "table_name": lit(table_name),
            "column_name": lit(column),
            "row_count": count("*"),
            "filled": count(column),
            "distinct_values": count_distinct(column),
            "text_length": total_length.cast("long"),
        }

    return union_by_name(
        summary_rows(
            df, *(build_metrics(name, column, dtype) for column, dtype in df.dtypes)
        )
        for name, df in tables.items()
    )


def audit_keys(marketplace: Marketplace) -> DataFrame:
    """Count the child rows that each join in `FOREIGN_KEYS` would drop, keep or duplicate."""
    tables = marketplace.tables()
    return union_by_name(
        audit_key(tables[child.name], tables[parent.name], join_key).select(
            lit(child.name).alias("child_table"),
            lit(parent.name).alias("parent_table"),
            "*",
        )
        for child, parent, join_key in FOREIGN_KEYS
    )


def audit_key(child_df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
    """Return one row of cardinality metrics for joining `child_df` to `parent_df`.

    The join is never executed. Both sides are counted per key with map-side aggregation, so a
    many-to-many key costs no more than any other.
    """
    tagged_keys_df = child_df.select(join_key, lit(True).alias("is_child")).union(
        parent_df.select(join_key, lit(False))
    )
    key_counts_df = tagged_keys_df.groupBy(join_key).agg(
        count_if("is_child").alias("children"),
        count_if(~col("is_child")).alias("parents"),
    )
    child_count = col("children")
    parent_count = when(col(join_key).isNotNull(), col("parents"))
    metrics = {
        "child_rows": child_count,
        "missing_keys": when(parent_count.isNull(), child_count),
        "unmatched": when(parent_count == 0, child_count),
        "matched_once": when(parent_count == 1, child_count),
        "multiplied": when(parent_count > 1, child_count),
        "joined_rows": child_count * parent_count,
    }
    return key_counts_df.agg(
        *(
            zeroifnull(F.sum(row_count)).alias(name)
            for name, row_count in metrics.items()
        )
    )
