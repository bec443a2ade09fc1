"""Map the action codes in the products to human-readable advice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_from_arrays,
    regexp_extract,
    replace,
    substring_index,
)

from lanecast.functions.numeric import sum_currency
from lanecast.operators.reshaping import union_by_name

# Scenario actions are "Escalate", "Monitor" or "Maintain", followed by the scenario name.
_ADVICE = {
    "reserve_capacity": "Book stock and transport capacity for this lane now.",
    "delivery_guardrails": "Allow more delivery time here until lateness falls.",
    "watch_acceleration": "Demand is climbing; recheck the forecast weekly.",
    "monitor_volatility": "Hold some safety stock against the volatility of sales.",
    "maintain_baseline": "Keep to the baseline plan for this lane.",
    "review_promise_window": "This order may miss its date; check route and promise.",
    "Escalate": "Escalate this lane under {scenario}, and have a fallback ready for that case.",
    "Monitor": "Monitor this lane under {scenario}, and look out for early signs of that case.",
    "Maintain": "Maintain the current plan under {scenario}, as it copes with that case.",
}
_ACTION_COLUMNS = ("recommended_action", "action")


def advice_for(action: Column) -> Column:
    """Return the advice text for an action code, or null if the code is unknown."""
    templates = map_from_arrays(lit(list(_ADVICE)), lit(list(_ADVICE.values())))
    scenario = regexp_extract(action, "(?s) (.*)", 1)
    return replace(
        templates[substring_index(action, " ", 1)], lit("{scenario}"), scenario
    )


def with_advice(df: DataFrame) -> DataFrame:
    """Add an `advice` column if `df` has an action column; otherwise return it unchanged."""
    for column in set(_ACTION_COLUMNS).intersection(df.columns):
        df = df.withColumn("advice", advice_for(col(column)))
    return df


def summarize_actions(
    exposure_df: DataFrame, grid_df: DataFrame, queue_df: DataFrame
) -> DataFrame:
    """Return the advice, case count and total impact (to the cent) for each source and action."""
    sources = {
        "inventory_exposure": exposure_df.select(
            "recommended_action", "revenue_at_risk"
        ),
        "scenario_grid": grid_df.select(
            "recommended_action", "scenario_revenue_at_risk"
        ),
        "action_queue": queue_df.select("action", "impact"),
    }
    actions_df = union_by_name(
        df.toDF("action", "money").withColumn("source", lit(name))
        for name, df in sources.items()
    )
    return actions_df.groupBy("source", "action").agg(
        advice_for(col("action")).alias("advice"),
        count("*").alias("cases"),
        sum_currency(col("money")).alias("impact"),
    )
