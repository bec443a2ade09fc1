"""Single-row executive KPI summary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from lanecast.columns import PROBABILITY
from lanecast.functions.bands import HIGH
from lanecast.functions.numeric import round_half_even
from lanecast.operators.reshaping import combine_summaries

# Maps each model quality KPI column to its source metric.
_QUALITY_KPIS = {
    "demand_model_mae": "MAE",
    "demand_model_mape": "MAPE",
    "delivery_model_roc_auc": "ROC AUC",
    "delivery_model_average_precision": "Average Precision",
}


@dataclass(frozen=True)
class BuildLabels:
    """Build metadata shown in the KPI row and on the dashboard."""

    owner: str = "Marketplace Operations"
    data_sources: str = "Marketplace order exports"
    title: str = "Demand and Delivery Outlook"


def summarise_kpis(
    exposure: DataFrame,
    scored_orders: DataFrame,
    scenario_grid: DataFrame,
    metrics: DataFrame,
    labels: BuildLabels = BuildLabels(),
) -> DataFrame:
    """Aggregate forecast, exposure, delivery risk, scenario and model KPIs into exactly one row."""
    high_risk_count = count_if(col("risk_level") == HIGH)
    total_cols = ("forecast_units_28d", "forecast_revenue_28d")
    summary = combine_summaries(
        exposure.agg(
            count("*").alias("demand_series_modeled"),
            *(
                round_half_even(zeroifnull(F.sum(name)), 2).alias(name)
                for name in total_cols
            ),
            high_risk_count.alias("high_inventory_exposure_lanes"),
        ),
        scored_orders.agg(
            count("*").alias("delivery_orders_scored"),
            high_risk_count.alias("high_delivery_risk_orders"),
            round_half_even(avg(PROBABILITY), 4).alias("avg_late_delivery_probability"),
        ),
        scenario_grid.agg(count_distinct("scenario").alias("scenario_count")),
        metrics.agg(
            *(
                F.max(when(col("metric") == metric, col("value"))).alias(name)
                for name, metric in _QUALITY_KPIS.items()
            )
        ),
    )
    owner = lit(labels.owner)
    sources = lit(labels.data_sources)
    return summary.select(
        owner.alias("project_owner"), sources.alias("data_sources"), "*"
    )
