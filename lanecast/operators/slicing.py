"""The BI report's slicers and its six measures, computed for any slicer selection.

A slicer filters only the tables it applies to and leaves the others unfiltered. Filtering out a
lane also removes its daily forecast rows and scenario rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when, zeroifnull

from lanecast.columns import CATEGORY
from lanecast.functions.bands import HIGH
from lanecast.operators.reshaping import (
    literal_table,
    explode_variants,
    combine_summaries,
    union_by_name,
)

NO_SLICER = "all"

# For each table, a mapping from applicable slicer to the column it filters on.
LANE_SLICERS = {"category": "category", "state": "state_id", "risk_level": "risk_level"}
ORDER_SLICERS = {
    "category": CATEGORY,
    "state": "customer_state",
    "risk_level": "risk_level",
}
STATE_SLICERS = {"state": "customer_state"}
ACTION_SLICERS = {"risk_level": "risk_level"}
SCENARIO_SLICERS = {"scenario": "scenario"}

_SLICE_KEY = ["slicer", "slice_value"]


@dataclass(frozen=True)
class SlicerSelection:
    """The selected values for each slicer. A slicer with no values applies no filter."""

    category: Sequence[str] = ()
    state: Sequence[str] = ()
    risk_level: Sequence[str] = ()
    scenario: Sequence[str] = ()

    def keep(self, df: DataFrame, slicers: Mapping[str, str]) -> DataFrame:
        """Filter `df` to rows that match the selection in all of the given slicers."""
        for slicer, column in slicers.items():
            if selected_values := getattr(self, slicer):
                df = df.filter(col(column).isin(*selected_values))
        return df

    def keep_with_lanes(self, df: DataFrame, exposure_df: DataFrame) -> DataFrame:
        """Filter forecast or scenario rows to the lanes that match the selection."""
        lanes_df = self.keep(exposure_df, LANE_SLICERS)
        return df.join(lanes_df, "series_id", "left_semi").select(df.columns)


def compute_measures(
    exposure_df: DataFrame,
    predictions_df: DataFrame,
    grid_df: DataFrame,
    queue_df: DataFrame,
    selection: SlicerSelection = SlicerSelection(),
) -> DataFrame:
    """Return one row of the six measures for `selection`. Sums and means over no rows are null."""
    lane_scenarios_df = selection.keep(
        selection.keep_with_lanes(grid_df, exposure_df), SCENARIO_SLICERS
    )
    return combine_summaries(
        selection.keep(exposure_df, LANE_SLICERS).agg(*_lane_measures()),
        selection.keep(queue_df, ACTION_SLICERS).agg(*_action_measures()),
        selection.keep(predictions_df, ORDER_SLICERS).agg(*_order_measures()),
        lane_scenarios_df.agg(*_scenario_measures()),
    )


def compute_measures_by_slice(
    exposure_df: DataFrame,
    predictions_df: DataFrame,
    grid_df: DataFrame,
    queue_df: DataFrame,
) -> DataFrame:
    """Compute the six measures overall and for each single category, state, risk level or scenario.

    Each table is aggregated once, covering all slicers that apply to it.
    """
    lane_scenarios_df = grid_df.join(
        exposure_df.select("series_id", "risk_level"), "series_id"
    )
    revenue_at_risk_df = _aggregate_by_slice(
        lane_scenarios_df, LANE_SLICERS | SCENARIO_SLICERS, _scenario_measures()
    )
    # Every lane has scenario rows, so they cover all slices. Add the overall slice explicitly
    # so that it exists even when there are no lanes.
    overall_key = dict.fromkeys(_SLICE_KEY, NO_SLICER)
    overall_df = literal_table(
        grid_df.sparkSession, [overall_key], "slicer string, slice_value string"
    )
    slices_df = (
        union_by_name([revenue_at_risk_df, overall_df])
        .groupBy(*_SLICE_KEY)
        .agg(*_scenario_measures())
    )

    slices_df = _with_measures(slices_df, exposure_df, LANE_SLICERS, _lane_measures())
    slices_df = _with_measures(slices_df, queue_df, ACTION_SLICERS, _action_measures())
    slices_df = _with_measures(
        slices_df, predictions_df, ORDER_SLICERS, _order_measures()
    )
    return slices_df.select(
        *_SLICE_KEY,
        "forecast_revenue_28d",
        "forecast_units_28d",
        "avg_inventory_exposure",
        zeroifnull("high_risk_actions").alias("high_risk_actions"),
        "avg_delivery_risk",
        "scenario_revenue_at_risk",
    )


def _lane_measures() -> list[Column]:
    return [
        F.sum("forecast_revenue_28d").alias("forecast_revenue_28d"),
        F.sum("forecast_units_28d").alias("forecast_units_28d"),
        avg("inventory_exposure_score").alias("avg_inventory_exposure"),
    ]


def _action_measures() -> list[Column]:
    return [count_if(col("risk_level") == HIGH).alias("high_risk_actions")]


def _order_measures() -> list[Column]:
    return [avg("delivery_risk_score").alias("avg_delivery_risk")]


def _scenario_measures() -> list[Column]:
    return [F.sum("scenario_revenue_at_risk").alias("scenario_revenue_at_risk")]


def _with_measures(
    slices_df: DataFrame,
    source_df: DataFrame,
    slicers: Mapping[str, str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Join `source_df` aggregates to each slice, unfiltered where its slicer does not apply."""
    slicer_applies = col("slicer").isin(*slicers)
    join_keys = {
        f"_{key}": when(slicer_applies, col(key)).otherwise(NO_SLICER)
        for key in _SLICE_KEY
    }
    measures_df = _aggregate_by_slice(source_df, slicers, aggregates)
    lookup_df = measures_df.withColumnsRenamed(dict(zip(_SLICE_KEY, join_keys)))
    return (
        slices_df.withColumns(join_keys)
        .join(lookup_df, list(join_keys), "left")
        .drop(*join_keys)
    )


def _aggregate_by_slice(
    df: DataFrame, slicers: Mapping[str, str], aggregates: Sequence[Column]
) -> DataFrame:
    slice_values = {NO_SLICER: lit(NO_SLICER)} | {
        name: col(column) for name, column in slicers.items()
    }
    slices = (
        {"slicer": lit(name), "slice_value": value}
        for name, value in slice_values.items()
    )
    return (
        explode_variants(df, *slices, keep=df.columns)
        .groupBy(*_SLICE_KEY)
        .agg(*aggregates)
    )
