"""Skew-safe left join for a right side that may contain many duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from lanecast.workspace import fits_broadcast

_MAX_COPIES_PER_CHUNK = 65_536


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, on: str | Column
) -> DataFrame:
    """Return `left.join(right, on, "left")` without shuffling all duplicates of a row to one task.

    Spark can only split a skewed key on the preserved side of an outer join. If `right` is too
    large to broadcast, it is deduplicated with counts, which are partially aggregated before the
    shuffle. Matched rows are then replicated by their count after the join.
    """
    if fits_broadcast(right):
        return left.join(right, on, "left")
    return left_join_counted(left, deduplicate_with_counts(right), on)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their counts in `_copies`, as input for `left_join_counted`."""
    return df.groupBy(*df.columns).agg(count("*").alias("_copies"))


def left_join_counted(left: DataFrame, right: DataFrame, on: str | Column) -> DataFrame:
    """Left join to the output of `deduplicate_with_counts`, then restore the duplicate matches."""
    return replicate_rows(
        left.join(right, on, "left").fillna({"_copies": 1}), "_copies"
    )


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be positive."""
    last_index = col(count_col).cast("long") - 1
    # Explode in two steps to keep the arrays small even for very large counts.
    offsets = sequence(lit(0).cast("long"), last_index, lit(_MAX_COPIES_PER_CHUNK))
    copy_ids = sequence(
        "_first", least(col("_first") + _MAX_COPIES_PER_CHUNK - 1, last_index)
    )
    exploded = df.withColumn("_first", explode(offsets)).withColumn(
        "_copy", explode(copy_ids)
    )
    return exploded.drop(count_col, "_first", "_copy")
