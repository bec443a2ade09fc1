"""Helpers for building and reshaping small DataFrames without joins."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, first, from_json, inline, lit, struct


def literal_records(records: Sequence[Mapping], schema: str) -> Column:
    """Convert a small list of records to a literal array of structs with the DDL `schema`."""
    return from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")


def literal_table(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of records without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(inline(literal_records(records, schema)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Merge the columns of DataFrames with at most one row each into exactly one row."""
    unioned_df = union_by_name(summary_dfs)
    return unioned_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned_df.columns)
    )


def explode_variants(
    df: DataFrame, *variants: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per variant, with the `keep` columns and the variant's own."""
    return df.select(*keep, inline(_struct_array(variants)))


def summary_rows(df: DataFrame, *summaries: Mapping[str, Column]) -> DataFrame:
    """Return one row per mapping of aggregate expressions, all computed in a single pass."""
    return df.agg(_struct_array(summaries).alias("summaries")).select(
        inline("summaries")
    )


def _struct_array(records: Sequence[Mapping[str, Column]]) -> Column:
    return array(
        *(
            struct(*(expr.alias(name) for name, expr in record.items()))
            for record in records
        )
    )
