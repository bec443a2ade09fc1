"""Read and write the ten data products as CSV with headers, each in a folder named after it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lanecast.operators.exposure import EXPOSURE_ORDER
from lanecast.operators.forecast import FORECAST_ORDER
from lanecast.operators.json_records import BOOKKEEPING_COLUMNS
from lanecast.operators.ranking import Ordering, sort_keys
from lanecast.operators.reshaping import literal_table
from lanecast.operators.scenarios import GRID_ORDER
from lanecast.operators.scorecards import PREDICTION_ORDER, SELLER_ORDER, STATE_ORDER
from lanecast.publishing.privacy import require_anonymous
from lanecast.sources import filesystem
from lanecast.sources.csv_files import read_csv, write_csv
from lanecast.workspace import run_in_parallel


@dataclass(frozen=True)
class Products:
    """The ten data products of a build. Field names match the published names."""

    demand_forecast: DataFrame
    inventory_exposure_recommendations: DataFrame
    delivery_risk_predictions: DataFrame
    seller_risk_summary: DataFrame
    state_delivery_summary: DataFrame
    what_if_scenarios: DataFrame
    executive_kpis: DataFrame
    decision_action_queue: DataFrame
    model_metrics: DataFrame
    feature_importance: DataFrame


class ProductSpec(NamedTuple):
    """A product's data contract: its schema, sort order and control total column.

    The sum of the `control` column lets a consumer check that it has loaded the whole product.
    """

    schema: str
    order: Ordering
    control: str | None


PRODUCT_SPECS = {
    "demand_forecast": ProductSpec(
        """date date, series_id string, category string, store_id string, state_id string,
        forecast_units double, forecast_revenue double, forecast_freight double,
        avg_price double""",
        FORECAST_ORDER,
        "forecast_revenue",
    ),
    "inventory_exposure_recommendations": ProductSpec(
        """series_id string, category string, store_id string, state_id string,
        forecast_units_28d double, forecast_revenue_28d double, forecast_freight_28d double,
        avg_recent_units double, demand_volatility double, avg_price double,
        recent_revenue_56d double, customer_state string, avg_delivery_risk_score double,
        late_delivery_rate double, demand_change_pct double, volatility_index double,
        revenue_at_risk double, inventory_exposure_score double, risk_level string,
        recommended_action string""",
        EXPOSURE_ORDER,
        "revenue_at_risk",
    ),
    "delivery_risk_predictions": ProductSpec(
        """order_id string, customer_state string, seller_state string, seller_city string,
        product_category_name_english string, total_price double, total_freight double,
        promised_lead_days double, actual_delivery_days double, delivery_slip_days double,
        late_delivery int, late_delivery_probability double, delivery_risk_score double,
        risk_level string, order_purchase_date date""",
        PREDICTION_ORDER,
        "total_price",
    ),
    "seller_risk_summary": ProductSpec(
        """seller_id string, seller_state string, seller_city string, orders long,
        avg_delivery_risk_score double, late_delivery_rate double, total_revenue double,
        total_freight double""",
        SELLER_ORDER,
        "total_revenue",
    ),
    "state_delivery_summary": ProductSpec(
        """customer_state string, orders long, avg_delivery_risk_score double,
        late_delivery_rate double, total_revenue double, avg_freight double""",
        STATE_ORDER,
        "total_revenue",
    ),
    "what_if_scenarios": ProductSpec(
        """scenario string, series_id string, item_id string, category string, store_id string,
        state_id string, scenario_forecast_units_28d double, scenario_service_risk double,
        scenario_revenue_at_risk double, recommended_action string""",
        GRID_ORDER,
        "scenario_revenue_at_risk",
    ),
    "executive_kpis": ProductSpec(
        """project_owner string, data_sources string, demand_series_modeled long,
        forecast_units_28d double, forecast_revenue_28d double, high_inventory_exposure_lanes long,
        delivery_orders_scored long, high_delivery_risk_orders long,
        avg_late_delivery_probability double, scenario_count long, demand_model_mae double,
        demand_model_mape double, delivery_model_roc_auc double,
        delivery_model_average_precision double""",
        ("project_owner",),
        "forecast_units_28d",
    ),
    "decision_action_queue": ProductSpec(
        "lane string, title string, score double, risk_level string, impact double, action string",
        ("position",),
        "impact",
    ),
    "model_metrics": ProductSpec(
        "model string, metric string, value double", ("position",), "value"
    ),
    "feature_importance": ProductSpec(
        "model string, feature string, importance double", ("position",), None
    ),
}
PRODUCT_NAMES = tuple(PRODUCT_SPECS)


def publish(spark: SparkSession, folder: str, /, **products: DataFrame) -> None:
    """Sort and write the given products, overwriting any previous or partial output.

    Nothing is written if any product contains a customer identifier.
    """

    def write_product(name: str) -> None:
        sorted_df = products[name].orderBy(*sort_keys(PRODUCT_SPECS[name].order))
        write_csv(sorted_df.drop(*BOOKKEEPING_COLUMNS), filesystem.join(folder, name))

    require_anonymous(products)
    run_in_parallel(spark, *(partial(write_product, name) for name in products))


def read_products(spark: SparkSession, folder: str) -> Products:
    """Read all products published in `folder` with their declared schemas.

    Raises a single FileNotFoundError listing every missing or incomplete product.
    """
    paths = {name: filesystem.join(folder, name) for name in PRODUCT_NAMES}
    if missing := [
        name for name, path in paths.items() if not filesystem.is_complete(spark, path)
    ]:
        raise FileNotFoundError(
            f"Products not published in {folder}: {', '.join(missing)}"
        )
    return Products(**{name: read_product(spark, folder, name) for name in paths})


def read_product(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a published product with its declared schema."""
    return read_csv(spark, filesystem.join(folder, name), PRODUCT_SPECS[name].schema)


def read_product_text(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a published product as raw strings, taking column names from the CSV header."""
    return read_csv(spark, filesystem.join(folder, name))


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's row count, column count and control total from its published files."""

    def compute_product_stats(name: str) -> dict:
        df = read_product_text(spark, folder, name)
        control_column = (
            col(PRODUCT_SPECS[name].control)
            if PRODUCT_SPECS[name].control
            else lit(None)
        )
        row_count, control_total = df.agg(
            count("*"), F.sum(control_column.cast("double"))
        ).first()
        return {
            "product": name,
            "row_count": row_count,
            "column_count": len(df.columns),
            "control_total": control_total,
        }

    stats = run_in_parallel(
        spark, *(partial(compute_product_stats, name) for name in PRODUCT_NAMES)
    )
    schema = "product string, row_count long, column_count int, control_total double"
    return literal_table(spark, stats, schema)
