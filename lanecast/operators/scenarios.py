"""What-if scenarios that recompute each lane under different demand, freight and service levels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    forall,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from lanecast.functions.bands import tone
from lanecast.functions.numeric import (
    clip_lower,
    clip_upper,
    exceeds_threshold,
    is_finite,
    meets_threshold,
    round_half_even,
)
from lanecast.operators.exposure import network_mean
from lanecast.operators.ranking import with_position
from lanecast.operators.reshaping import literal_records
from lanecast.workspace import fits_broadcast


@dataclass(frozen=True)
class Scenario:
    """A named set of multipliers, where 1 means no change."""

    scenario: str
    demand_multiplier: float = 1.0
    freight_multiplier: float = 1.0
    service_multiplier: float = 1.0

    @property
    def column_name(self) -> str:
        """The name's words in snake case: 'Demand Spike +15%' gives 'demand_spike'."""
        return "_".join(
            word.lower() for word in self.scenario.split() if word.isalnum()
        )


BASE_CASE = Scenario("Base Case")
# The six scenarios evaluated in every build.
STANDARD_SCENARIOS = (
    BASE_CASE,
    Scenario("Demand Spike +15%", demand_multiplier=1.15),
    Scenario("Freight Shock +20%", freight_multiplier=1.2),
    Scenario("Delivery Slowdown +10%", service_multiplier=1.1),
    Scenario("Combined Disruption", 1.15, 1.2, 1.1),
    Scenario("Regional Rebalance", 0.98, 1.04, 0.84),
)

MULTIPLIERS = ("demand_multiplier", "freight_multiplier", "service_multiplier")
SCENARIO_FIELDS = ", ".join(
    ["scenario string", *(f"{name} double" for name in MULTIPLIERS)]
)
GRID_ORDER = ("scenario", "series_id")


def apply_scenarios(
    exposure_df: DataFrame,
    states_df: DataFrame,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
) -> DataFrame:
    """Return one row per lane and scenario. Scenarios are embedded in the plan as a literal."""
    scenario_array = literal_records(
        [asdict(scenario) for scenario in scenarios], SCENARIO_FIELDS
    )
    return _compute_outcomes(exposure_df.select("*", inline(scenario_array)), states_df)


def apply_scenario_table(
    exposure_df: DataFrame, states_df: DataFrame, scenarios_df: DataFrame
) -> DataFrame:
    """Return one row per lane and scenario row, skipping scenarios with a non-finite multiplier.

    The scenario table can be any size. Within the broadcast limit, it is attached to each lane
    through a scalar subquery. Otherwise, scenarios are numbered and each lane is exploded over
    those numbers and joined on them, which distributes the work evenly.
    """
    valid_df = scenarios_df.filter(forall(array(*MULTIPLIERS), is_finite))
    if fits_broadcast(scenarios_df):
        scenario_array = valid_df.agg(
            collect_list(struct("scenario", *MULTIPLIERS))
        ).scalar()
        return _compute_outcomes(
            exposure_df.withColumn("_all", scenario_array).select("*", inline("_all")),
            states_df,
        )
    numbered_df = with_position(valid_df, ["scenario"]).withColumnRenamed(
        "position", "_case"
    )
    scenario_ids = sequence(
        lit(1).cast("long"), lit(max(numbered_df.count(), 1)).cast("long")
    )
    exploded_df = exposure_df.withColumn("_case", explode(scenario_ids))
    return _compute_outcomes(exploded_df.join(numbered_df, "_case"), states_df)


def summarise_scenarios(grid_df: DataFrame) -> DataFrame:
    """Compute mean service risk, total revenue at risk and total units per scenario."""
    sum_columns = ("scenario_revenue_at_risk", "scenario_forecast_units_28d")
    return grid_df.groupBy("scenario").agg(
        round_half_even(avg("scenario_service_risk"), 4).alias("scenario_service_risk"),
        *(round_half_even(F.sum(name), 2).alias(name) for name in sum_columns),
    )


def with_outlook(
    summary_df: DataFrame, base_scenario: str = BASE_CASE.scenario
) -> DataFrame:
    """Add an outlook, a tone and volume relative to `base_scenario` to each scenario summary."""
    units = col("scenario_forecast_units_28d")
    risk = col("scenario_service_risk")
    base_units = F.max(when((col("scenario") == base_scenario) & (units != 0), units))
    divisor = summary_df.agg(coalesce(base_units, lit(1.0))).scalar()
    outlook = when(exceeds_threshold(risk, 0.58), "protect").when(
        exceeds_threshold(risk, 0.34), "watch"
    )
    return summary_df.select(
        "scenario",
        "scenario_service_risk",
        "scenario_revenue_at_risk",
        when(units != 0, units / divisor).otherwise(1.0).alias("multiplier"),
        outlook.otherwise("within_limits").alias("outlook"),
        tone(100 * risk).alias("tone"),
    )


def compute_outlooks(grid_df: DataFrame) -> DataFrame:
    """Compute the outlook for each scenario in `grid_df`."""
    return with_outlook(summarise_scenarios(grid_df))


def expand_by_scenario(
    df: DataFrame,
    grid_df: DataFrame,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
) -> DataFrame:
    """Repeat each row per scenario, adding a volume `multiplier` computed over all of `grid_df`."""
    scenario_names = lit([scenario.scenario for scenario in scenarios])
    exploded_df = df.withColumn("scenario", explode(scenario_names))
    return exploded_df.join(
        compute_outlooks(grid_df).select("scenario", "multiplier"), "scenario"
    )


def pivot_revenue_at_risk(
    grid_df: DataFrame, scenarios: Sequence[Scenario] = STANDARD_SCENARIOS
) -> DataFrame:
    """Pivot revenue at risk to one row per category and one column per scenario."""

    def sum_revenue_at_risk(scenario: Scenario) -> Column:
        revenue_at_risk = when(
            col("scenario") == scenario.scenario, col("scenario_revenue_at_risk")
        )
        return round_half_even(F.sum(revenue_at_risk), 2).alias(scenario.column_name)

    return grid_df.groupBy("category").agg(*map(sum_revenue_at_risk, scenarios))


def _compute_outcomes(lane_scenarios_df: DataFrame, states_df: DataFrame) -> DataFrame:
    demand_multiplier, freight_multiplier, service_multiplier = map(col, MULTIPLIERS)
    risk_score = (
        col("inventory_exposure_score") * service_multiplier
        + 0.16 * network_mean(states_df, "avg_delivery_risk_score")
        + 0.18 * col("avg_delivery_risk_score")
    )
    # Higher freight costs increase service risk; lower costs do not reduce it.
    service_risk = clip_upper(
        risk_score / 100 + 0.18 * clip_lower(freight_multiplier - 1, 0), 1
    )

    risk = col("_risk")
    action = when(meets_threshold(risk, 0.62), "Escalate").when(
        meets_threshold(risk, 0.38), "Monitor"
    )
    revenue_at_risk = (
        col("revenue_at_risk")
        * demand_multiplier
        * freight_multiplier
        * service_multiplier
    )
    return lane_scenarios_df.withColumn("_risk", service_risk).select(
        "scenario",
        "series_id",
        col("category").alias("item_id"),
        "category",
        col("state_id").alias("store_id"),
        "state_id",
        round_half_even(col("forecast_units_28d") * demand_multiplier, 2).alias(
            "scenario_forecast_units_28d"
        ),
        round_half_even(risk, 4).alias("scenario_service_risk"),
        round_half_even(revenue_at_risk, 2).alias("scenario_revenue_at_risk"),
        concat_ws(" ", action.otherwise("Maintain"), "scenario").alias(
            "recommended_action"
        ),
    )
