"""Global row numbers and running totals, without moving all rows to a single partition.

Rows are range-partitioned by the sort order. Boundaries are sampled from the full sort key, so a
skewed group or heavily tied value is spread over many partitions. Partitions are processed
independently and exchange only one subtotal each. The partitioned data is staged because
recomputing it would sample different boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from lanecast.workspace import stage

Ordering = Sequence[str]
"""Column names from most to least significant. A leading '-' sorts that column descending."""


def sort_keys(ordering: Ordering) -> list[Column]:
    return [desc(key[1:]) if key.startswith("-") else asc(key) for key in ordering]


def top_n(df: DataFrame, ordering: Ordering, n: int) -> DataFrame:
    """Return the top `n` rows with their `position`. Intended for small, report-sized `n`."""
    ranked_df = top_n_as_array(df, ordering, n).select(
        posexplode("top").alias("index", "row")
    )
    return ranked_df.select("row.*", (col("index") + 1).cast("long").alias("position"))


def top_n_as_array(df: DataFrame, ordering: Ordering, n: int) -> DataFrame:
    """Return one row with the top `n` rows in the array `top`. Each task emits only its top `n`."""

    def compare_rows(left_row: Column, right_row: Column) -> Column:
        # Swap the operands of descending keys so a single struct comparison covers all keys.
        pairs = [
            (
                (right_row[key[1:]], left_row[key[1:]])
                if key.startswith("-")
                else (left_row[key], right_row[key])
            )
            for key in ordering
        ]
        left, right = (struct(*values) for values in zip(*pairs))
        return when(left < right, -1).when(left > right, 1).otherwise(0)

    top_df = df.orderBy(*sort_keys(ordering)).limit(n)
    return top_df.agg(
        array_sort(collect_list(struct(*df.columns)), compare_rows).alias("top")
    )


def with_position(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Add `position`, a global 1-based row number."""
    keys = sort_keys(ordering)
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    id_columns = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    staged_df = stage(sorted_df.withColumns(id_columns), "positions")

    # Safe to collect: one row per shuffle partition, regardless of table size.
    partition_stats = sorted(
        staged_df.groupBy("_slice").agg(count("*"), F.min("_row")).collect()
    )
    start_positions = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=1
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for (partition_id, _, first_row_id), start_position in zip(
        partition_stats, start_positions
    ):
        offsets[partition_id] = start_position - first_row_id
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), col("_slice"))
    return staged_df.select(*df.columns, (col("_row") + offset).alias("position"))


def with_position_within(
    df: DataFrame, group_key: str, ordering: Ordering
) -> DataFrame:
    """Add `position`, a 1-based row number per non-null `group_key`, for groups of any size."""
    ranked_df = with_position(df, [group_key, *ordering])
    group_starts_df = stage(
        ranked_df.groupBy(group_key).agg(F.min("position").alias("_start")),
        "group-starts",
    )
    position = col("position") - col("_start") + 1
    return ranked_df.join(group_starts_df, group_key).select(
        *df.columns, position.alias("position")
    )


def with_running_totals(
    df: DataFrame, group_key: str, ordering: Ordering, totals: Mapping[str, str]
) -> DataFrame:
    """Add inclusive running totals. `totals` maps each output name to the column to sum.

    Totals reset for each non-null `group_key`. `ordering` must have no ties within a group.
    """
    partitioned_df = df.repartitionByRange(*sort_keys([group_key, *ordering]))
    staged_df = stage(
        partitioned_df.withColumn("_slice", spark_partition_id()), "running-totals"
    )

    frame_start = Window.unboundedPreceding
    prior_partitions_window = (
        Window.partitionBy(group_key).orderBy("_slice").rowsBetween(frame_start, -1)
    )
    offsets_df = staged_df.groupBy(group_key, "_slice").agg(
        *(
            F.sum(F.sum(column)).over(prior_partitions_window).alias(name)
            for name, column in totals.items()
        )
    )
    partition_window = Window.partitionBy(group_key, "_slice").orderBy(
        *sort_keys(ordering)
    )
    running_totals = {
        name: zeroifnull(name)
        + F.sum(column).over(partition_window.rowsBetween(frame_start, 0))
        for name, column in totals.items()
    }
    return (
        staged_df.join(offsets_df, [group_key, "_slice"])
        .withColumns(running_totals)
        .drop("_slice")
    )
