"""Stage the two input tables for every analysis: delivered orders and daily demand.

Both derive from the order lines, which are by far the largest intermediate result. The lines are
materialized only when two steps read them, pruned to the columns those steps need, and deleted as
soon as both finish.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, isnotnull, isnull, struct

from lanecast.operators.demand import DEMAND_INPUTS, sum_daily_demand
from lanecast.operators.lines import (
    DELIVERED_STATUS,
    MEASUREMENT_COLUMNS,
    build_delivered_lines,
    impute_measurements,
    compute_measurement_medians,
)
from lanecast.operators.orders import (
    ORDER_COLUMNS,
    roll_up_delivered_orders,
    measurement_aggregates,
    roll_up_orders,
    rollup_inputs,
    with_mean_measurements,
)
from lanecast.sources.marketplace import Marketplace, read_marketplace
from lanecast.workspace import ZSTD_OPTIONS, run_in_parallel, stage, staged_briefly

Medians = Mapping[str, float | None]


@dataclass(frozen=True)
class StagedOrders:
    """One row per delivered order, plus any medians used to impute line measurements."""

    rows: DataFrame
    line_medians: Medians = field(default_factory=dict)


def read_delivered(spark: SparkSession, folder: str) -> Marketplace:
    """Read the Parquet tables in `folder`, keeping only delivered orders."""
    return read_marketplace(spark, folder, [DELIVERED_STATUS])


def stage_orders(
    marketplace: Marketplace, columns: Collection[str], medians: Medians | None = None
) -> StagedOrders:
    """Stage delivered orders with the given columns. `medians` overrides the computed medians."""
    if not _needs_medians(columns):
        return StagedOrders(
            stage(roll_up_delivered_orders(marketplace, columns), "orders")
        )
    with _stage_shared_lines(marketplace, rollup_inputs(columns)) as lines_df:
        return _stage_orders_from_lines(lines_df, columns, medians)


def stage_full_orders(marketplace: Marketplace) -> StagedOrders:
    """Stage delivered orders with all columns, without materializing or reshuffling their lines.

    The aggregation reuses the partitioning from the order join. Only the line measurements are
    staged alongside the orders, as rows with a null `order_id`, to compute the medians.
    """
    lines_df = build_delivered_lines(marketplace).select(
        sorted(rollup_inputs(ORDER_COLUMNS))
    )
    non_measurement_columns = [
        name for name in ORDER_COLUMNS if name not in MEASUREMENT_COLUMNS
    ]
    aggregated_df = roll_up_orders(
        lines_df, non_measurement_columns, further=measurement_aggregates()
    )
    # The generator blocks column pruning, so both branches have identical shuffles that Spark reuses.
    measurements_df = lines_df.select(inline(array(struct(*lines_df.columns)))).select(
        *MEASUREMENT_COLUMNS
    )
    combined_df = stage(
        aggregated_df.unionByName(measurements_df, allowMissingColumns=True),
        "orders",
        **ZSTD_OPTIONS,
    )
    medians = compute_measurement_medians(combined_df.filter(isnull("order_id")))
    orders_df = with_mean_measurements(
        combined_df.filter(isnotnull("order_id")), medians
    )
    return StagedOrders(orders_df.select("order_id", *ORDER_COLUMNS), medians)


def stage_daily_demand(marketplace: Marketplace) -> DataFrame:
    """Stage daily demand, with one row for each series and day that had sales."""
    return _stage_demand_from_lines(build_delivered_lines(marketplace))


def stage_orders_and_demand(
    marketplace: Marketplace, columns: Collection[str], medians: Medians | None = None
) -> tuple[StagedOrders, DataFrame]:
    """Stage orders and demand, running the joins once. `medians` overrides the computed medians."""
    with _stage_shared_lines(
        marketplace, [*rollup_inputs(columns), *DEMAND_INPUTS]
    ) as lines_df:
        orders, daily_demand_df = run_in_parallel(
            marketplace.spark,
            lambda: _stage_orders_from_lines(lines_df, columns, medians),
            lambda: _stage_demand_from_lines(lines_df),
        )
    return orders, daily_demand_df


def _stage_shared_lines(
    marketplace: Marketplace, columns: Iterable[str]
) -> AbstractContextManager[DataFrame]:
    lines_df = build_delivered_lines(marketplace).select(sorted(set(columns)))
    return staged_briefly(marketplace.spark, lines_df, "lines")


def _needs_medians(columns: Iterable[str]) -> bool:
    return not set(MEASUREMENT_COLUMNS).isdisjoint(columns)


def _stage_orders_from_lines(
    lines_df: DataFrame, columns: Collection[str], medians: Medians | None = None
) -> StagedOrders:
    if medians is None:
        medians = (
            compute_measurement_medians(lines_df) if _needs_medians(columns) else {}
        )
    orders_df = roll_up_orders(impute_measurements(lines_df, medians), columns)
    return StagedOrders(stage(orders_df, "orders"), medians)


def _stage_demand_from_lines(lines_df: DataFrame) -> DataFrame:
    return stage(sum_daily_demand(lines_df), "daily-demand")
