"""Release validation rules for a build. They read only the published files, as a consumer would."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from lanecast.columns import PROBABILITY
from lanecast.functions.parsing import parse_number, parse_text
from lanecast.operators.actions import QUEUE_LANES
from lanecast.operators.forecast import HORIZON_DAYS
from lanecast.operators.reshaping import literal_table
from lanecast.publishing.payload import PAYLOAD_FILE, read_payload
from lanecast.publishing.privacy import forbidden_columns
from lanecast.publishing.products import PRODUCT_NAMES, read_product_text
from lanecast.workspace import run_in_parallel
from lanecast.sources import filesystem

logger = logging.getLogger(__name__)

REQUIRED_METRICS = ("MAE", "MAPE", "ROC AUC", "Average Precision", "F1")
REQUIRED_FORECAST_COLUMNS = (
    "series_id",
    "category",
    "forecast_units",
    "forecast_revenue",
)

# Maps a file's column names to a rule's aggregate expression, or None if its column is missing.
MetricBuilder = Callable[[Sequence[str]], Column | None]


@dataclass(frozen=True)
class ReleaseThresholds:
    """Minimum data coverage and model performance required to release a build."""

    series: int = 50
    orders: int = 90_000
    roc_auc: float = 0.65
    scenarios: int = 5
    actions: int = 20


@dataclass(frozen=True)
class Rule:
    """A metric computed on one file and the inclusive bounds it must satisfy."""

    name: str
    observe: MetricBuilder
    lowest: float = 0
    highest: float = math.inf

    def verdict(self, observed: float | None) -> dict:
        passed = observed is not None and self.lowest <= observed <= self.highest
        return {"rule": self.name, "observed": observed, "passed": passed}


def release_rules(thresholds: ReleaseThresholds) -> dict[str, list[Rule]]:
    """Return the content validation rules, keyed by file name."""
    return {
        "executive_kpis": [
            _equality_rule("kpi_rows", lambda columns: count("*"), 1),
            Rule("series", _numeric_metric("demand_series_modeled"), thresholds.series),
            Rule(
                "orders", _numeric_metric("delivery_orders_scored"), thresholds.orders
            ),
            Rule(
                "roc_auc", _numeric_metric("delivery_model_roc_auc"), thresholds.roc_auc
            ),
            Rule("mae", _numeric_metric("demand_model_mae"), math.nextafter(0, 1)),
            Rule("scenarios", _numeric_metric("scenario_count"), thresholds.scenarios),
        ],
        "demand_forecast": [
            _equality_rule(
                "forecast_dates", _column_metric("date", count_distinct), HORIZON_DAYS
            ),
            _equality_rule(
                "forecast_columns",
                lambda columns: lit(
                    len(set(columns).intersection(REQUIRED_FORECAST_COLUMNS))
                ),
                len(REQUIRED_FORECAST_COLUMNS),
            ),
            _range_rule("forecast_units", "forecast_units", 0, math.inf),
        ],
        "inventory_exposure_recommendations": [
            _range_rule("exposure_score", "inventory_exposure_score", 0, 100),
            _not_null_rule("exposure_action", "recommended_action"),
        ],
        "delivery_risk_predictions": [
            _range_rule("risk_score", "delivery_risk_score", 0, 100),
            _range_rule("probability", PROBABILITY, 0, 1),
            _equality_rule(
                "customer_columns",
                lambda columns: lit(len(forbidden_columns(columns))),
                0,
            ),
        ],
        "decision_action_queue": [
            _required_values_rule("queue_lanes", "lane", QUEUE_LANES),
            _not_null_rule("queue_action", "action"),
        ],
        "model_metrics": [_required_values_rule("metrics", "metric", REQUIRED_METRICS)],
        PAYLOAD_FILE: [
            Rule(
                "payload_actions", _array_size_metric("actionQueue"), thresholds.actions
            ),
            Rule(
                "payload_scenarios",
                _array_size_metric("scenarioSummary"),
                thresholds.scenarios,
            ),
        ],
    }


def check_release(
    spark: SparkSession,
    folder: str,
    thresholds: ReleaseThresholds = ReleaseThresholds(),
) -> DataFrame:
    """Validate a build and return one row per rule with its observed value and pass/fail result.

    A missing, partially written or unreadable product fails its rules without raising an error.
    """
    rules = release_rules(thresholds)
    files = (*PRODUCT_NAMES, PAYLOAD_FILE)
    tasks = (
        partial(_compute_rule_metrics, spark, folder, name, rules.get(name, []))
        for name in files
    )
    metrics_by_file = dict(zip(files, run_in_parallel(spark, *tasks)))

    readable_count = sum(metrics_by_file[name] is not None for name in PRODUCT_NAMES)
    results = [
        {
            "rule": "products",
            "observed": readable_count,
            "passed": readable_count == len(PRODUCT_NAMES),
        }
    ]
    for name, file_rules in rules.items():
        results += [
            rule.verdict((metrics_by_file[name] or {}).get(rule.name))
            for rule in file_rules
        ]
    return literal_table(spark, results, "rule string, observed double, passed boolean")


def _compute_rule_metrics(
    spark: SparkSession, folder: str, name: str, rules: Sequence[Rule]
) -> dict | None:
    try:
        if name == PAYLOAD_FILE:
            df = read_payload(spark, folder)
        elif filesystem.is_complete(spark, filesystem.join(folder, name)):
            df = read_product_text(spark, folder, name)
        else:
            raise ValueError("It is missing or was not written to its end")
        metric_exprs = {rule.name: rule.observe(df.columns) for rule in rules}
        agg_exprs = [
            expr.alias(rule_name)
            for rule_name, expr in metric_exprs.items()
            if expr is not None
        ]
        return df.agg(count("*"), *agg_exprs).first().asDict() if df.columns else None
    except (PySparkException, Py4JJavaError, ValueError) as error:
        logger.warning(
            "Cannot read %s in %s: %s", name, folder, str(error).splitlines()[0]
        )
        return None


def _column_metric(column: str, aggregate: Callable[[Column], Column]) -> MetricBuilder:
    return lambda columns: aggregate(col(column)) if column in columns else None


def _numeric_metric(column: str) -> MetricBuilder:
    return _column_metric(column, lambda text: F.min(parse_number(text)))


def _array_size_metric(column: str) -> MetricBuilder:
    return _column_metric(column, lambda records: F.min(array_size(records)))


def _equality_rule(name: str, metric_builder: MetricBuilder, expected: int) -> Rule:
    return Rule(name, metric_builder, expected, expected)


def _range_rule(name: str, column: str, min_value: float, max_value: float) -> Rule:
    def count_violations(text: Column) -> Column:
        return count("*") - count_if(parse_number(text).between(min_value, max_value))

    return _equality_rule(name, _column_metric(column, count_violations), 0)


def _not_null_rule(name: str, column: str) -> Rule:
    return _equality_rule(
        name,
        _column_metric(column, lambda text: count_if(parse_text(text).isNull())),
        0,
    )


def _required_values_rule(name: str, column: str, values: Sequence[str]) -> Rule:
    distinct_matches = _column_metric(
        column, lambda text: count_distinct(when(text.isin(*values), text))
    )
    return _equality_rule(name, distinct_matches, len(values))
