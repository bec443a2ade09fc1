"""The command line: screen exports, build and explore the products, and run queries and streams."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from lanecast.catalog import discover_queries
from lanecast.operators.actions import ALL_LANES, QUEUE_LANES, QueueFilter
from lanecast.operators.demand import TOP_SERIES_COUNT
from lanecast.operators.exposure import EXPOSURE_ORDER
from lanecast.operators.kpis import BuildLabels
from lanecast.operators.ranking import sort_keys
from lanecast.operators.slicing import SlicerSelection
from lanecast.plans.analysis import Training, load_or_train_classifier
from lanecast.plans.fitted import build_products
from lanecast.plans.follow_up import refresh_products
from lanecast.plans.staging import read_delivered
from lanecast.publishing.advice import with_advice
from lanecast.publishing.products import read_products
from lanecast.publishing.release import ReleaseThresholds, check_release
from lanecast.publishing.views import VIEW_NAMES, view
from lanecast.session import build_session
from lanecast.sources import filesystem
from lanecast.sources.feeds import Feed, read_updates
from lanecast.sources.marketplace import (
    EXPORTS,
    Marketplace,
    read_marketplace,
    read_marketplace_csv,
)
from lanecast.sources.screening import validate_exports
from lanecast.streaming import jobs

# Streaming jobs that need only a work directory and the static tables, as (job class, reader).
_SIMPLE_STREAM_JOBS = {
    "order-lines": (jobs.OrderLineStream, read_marketplace),
    "daily-demand": (jobs.DailyDemandStream, read_delivered),
    "order-book": (jobs.OrderBookStream, read_marketplace),
    "corrected-demand": (jobs.CorrectedDemandStream, read_delivered),
    "state-late-rates": (jobs.StateLateRateStream, read_delivered),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return 1 if `screen` or `check` fails validation, or 2 for invalid input."""
    arguments = _build_parser().parse_args(argv)
    if arguments.run is _run_list:
        return _run_list()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lanecast").setLevel(
        logging.WARNING if arguments.quiet else logging.INFO
    )
    try:
        return arguments.run(spark or build_session(master=arguments.master), arguments)
    except (FileNotFoundError, ValueError) as error:
        print(f"lanecast: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanecast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    parser.add_argument("--quiet", action="store_true", help="do not report progress")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[..., int]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_screen_arguments(add_command("screen", _run_screen))
    _add_build_arguments(add_command("build", _run_build))
    _add_refresh_arguments(add_command("refresh", _run_refresh))
    _add_check_arguments(add_command("check", _run_check))
    _add_view_arguments(add_command("view", _run_view))
    add_command("list", _run_list)
    _add_query_arguments(add_command("query", _run_query))
    _add_stream_arguments(add_command("stream", _run_stream))
    return parser


def _add_export_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input_dir", help="folder with the six exports")
    parser.add_argument("output_dir", help="folder for the products")
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--parquet", action="store_true", help="read <table>.parquet, not CSV"
    )
    _add_file_argument(source_group.add_argument)


def _add_file_argument(add_argument: Callable[..., argparse.Action]) -> None:
    add_argument(
        "--file",
        action="append",
        default=[],
        type=_parse_file_override,
        metavar="TABLE=NAME",
        help="an export that is not called <table>.csv; may be repeated",
    )


def _read_exports(spark: SparkSession, arguments: argparse.Namespace) -> Marketplace:
    if arguments.parquet:
        return read_marketplace(spark, arguments.input_dir)
    return read_marketplace_csv(spark, arguments.input_dir, dict(arguments.file))


def _add_screen_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input_dir", help="folder with the six exports")
    parser.add_argument(
        "output_dir", help="new folder for the sound and the quarantined records"
    )
    _add_file_argument(parser.add_argument)


def _run_screen(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Quarantine the CSV records that have more fields than their header."""
    report = validate_exports(
        spark, arguments.input_dir, arguments.output_dir, dict(arguments.file)
    )
    _show_result(report)
    return 0 if report.filter("NOT accepted").isEmpty() else 1


def _add_build_arguments(parser: argparse.ArgumentParser) -> None:
    _add_export_arguments(parser)
    parser.add_argument(
        "--model-dir", help="save both models here, for scoring and `refresh`"
    )
    parser.add_argument(
        "--series",
        type=int,
        default=TOP_SERIES_COUNT,
        help="series to forecast; 0 for all",
    )
    parser.add_argument(
        "--consistent-features",
        action="store_true",
        help="compute the deviation and series age while forecasting exactly as in training",
    )
    parser.add_argument(
        "--early-stopping",
        action="store_true",
        help="train only while a watched tenth of the rows improves, with the demand L2 penalty",
    )
    for label in fields(BuildLabels):
        parser.add_argument(
            _to_cli_flag(label.name), default=label.default, help="shown in the KPIs"
        )


def _run_build(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Train both models on the exports, and publish the products and the dashboard document."""
    training = Training(
        series=arguments.series or None,
        consistent_features=arguments.consistent_features,
    )
    if arguments.early_stopping:
        training = training.stopped_early()
    market = _read_exports(spark, arguments)
    labels = _settings_from_arguments(BuildLabels, arguments)
    _show_result(
        build_products(
            market, arguments.output_dir, training, labels, arguments.model_dir
        )
    )
    return 0


def _add_refresh_arguments(parser: argparse.ArgumentParser) -> None:
    _add_export_arguments(parser)
    parser.add_argument(
        "--model-dir", required=True, help="where `build` saved both models"
    )
    parser.add_argument(
        "--updates", help="folder with an order_updates.parquet to apply first"
    )


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Republish everything with a build's saved models, and show how each lane has changed."""
    market = _read_exports(spark, arguments)
    updates = read_updates(spark, arguments.updates) if arguments.updates else None
    changes = refresh_products(
        market, arguments.output_dir, arguments.model_dir, updates
    )
    comparison_columns = (
        "previous_score",
        "inventory_exposure_score",
        "previous_action",
    )
    ranked = changes.orderBy(*sort_keys(EXPOSURE_ORDER))
    _show_result(
        ranked.select(
            "series_id", "presence", *comparison_columns, "recommended_action"
        )
    )
    return 0


def _add_check_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("output_dir", help="folder with published products")
    for threshold in fields(ReleaseThresholds):
        parser.add_argument(
            _to_cli_flag(f"min_{threshold.name}"),
            dest=threshold.name,
            type=float,
            default=threshold.default,
            help="default: %(default)s",
        )


def _run_check(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Check published products against the release rules."""
    results = check_release(
        spark,
        arguments.output_dir,
        _settings_from_arguments(ReleaseThresholds, arguments),
    )
    _show_result(results)
    return 0 if results.filter("NOT passed").isEmpty() else 1


def _add_view_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=VIEW_NAMES, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("output_dir", help="folder with published products")
    for slicer in fields(SlicerSelection):
        parser.add_argument(
            _to_cli_flag(slicer.name),
            action="append",
            default=[],
            help="keep this; may be repeated",
        )
    parser.add_argument(
        "--store",
        dest="state",
        action="append",
        help="the same as --state: each state is a store",
    )
    parser.add_argument("--search", default="", help="text to find in the action queue")
    parser.add_argument(
        "--lane", choices=QUEUE_LANES, default=ALL_LANES, help="of the queue"
    )
    _add_output_arguments(parser)


def _run_view(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Show a published product or a dashboard panel, filtered by the selected slicers."""
    products = read_products(spark, arguments.output_dir)
    queue_filter = QueueFilter(arguments.search, arguments.lane)
    view_df = view(
        products,
        arguments.name,
        _settings_from_arguments(SlicerSelection, arguments),
        queue_filter,
    )
    _output_result(with_advice(view_df), arguments)
    return 0


def _run_list() -> int:
    """List every query with its description."""
    docstrings = {
        name: inspect.getdoc(query) for name, query in discover_queries().items()
    }
    sys.stdout.write(
        "".join(f"{name}: {doc.splitlines()[0]}\n" for name, doc in docstrings.items())
    )
    return 0


def _add_query_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see `lanecast list`"
    )
    parser.add_argument("folder", help="folder with the Parquet tables")
    parser.add_argument("--dir", help="where a job keeps its products, model or state")
    _add_output_arguments(parser)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run one query on Parquet tables, and print or save its result."""
    query = discover_queries()[arguments.name]
    dir_params = [
        name for name in inspect.signature(query).parameters if name.endswith("_dir")
    ]
    if arguments.dir and not dir_params:
        raise ValueError(f"{arguments.name} keeps no files, so it takes no --dir")
    _output_result(
        query(spark, arguments.folder, **dict.fromkeys(dir_params, arguments.dir)),
        arguments,
    )
    return 0


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=[*_SIMPLE_STREAM_JOBS, "order-status", "order-scoring"]
    )
    parser.add_argument("folder", help="folder with the static Parquet tables")
    parser.add_argument("feed", help="folder in which new Parquet files arrive")
    parser.add_argument("work_dir", help="folder for the job's tables and checkpoint")
    parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    parser.add_argument(
        "--compact-every",
        type=int,
        default=jobs.StreamJob.compact_every,
        help="rewrite the appended tables after so many batches; 0 for never; default: %(default)s",
    )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Process the files added to a feed since the job last ran."""
    job = _create_stream_job(spark, arguments.job, arguments.folder, arguments.work_dir)
    job.compact_every = arguments.compact_every
    if arguments.every:
        job.start(
            Feed(arguments.feed), processingTime=arguments.every
        ).awaitTermination()
    else:
        job.drain(Feed(arguments.feed))
    return 0


def _create_stream_job(
    spark: SparkSession, name: str, folder: str, work_dir: str
) -> jobs.StreamJob:
    if name == "order-status":
        return jobs.OrderStatusStream(spark, work_dir)
    if name == "order-scoring":
        model = load_or_train_classifier(
            spark, folder, filesystem.join(work_dir, "model")
        )
        return jobs.ApprovalScoringStream(
            read_marketplace(spark, folder), work_dir, model
        )
    job_class, reader = _SIMPLE_STREAM_JOBS[name]
    return job_class(reader(spark, folder), work_dir)


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--save", help="write the result as Parquet to this new folder")
    parser.add_argument(
        "--rows", type=int, default=40, help="rows to print without --save"
    )


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        _show_result(result, arguments.rows)


def _show_result(result: DataFrame, num_rows: int = 40) -> None:
    ordered = result.orderBy("position") if "position" in result.columns else result
    ordered.show(num_rows, truncate=60)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _settings_from_arguments(cls: type, arguments: argparse.Namespace):
    """Build a settings dataclass from the CLI options that match its field names."""
    return cls(**{field.name: getattr(arguments, field.name) for field in fields(cls)})


def _parse_file_override(text: str) -> tuple[str, str]:
    table, _, filename = text.partition("=")
    tables = [export.name for export in EXPORTS]
    if table not in tables or not filename:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME with one of {', '.join(tables)}"
        )
    return table, filename
