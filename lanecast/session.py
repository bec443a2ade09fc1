"""SparkSession creation and the Spark configuration that the jobs rely on."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied at session startup. A caller-provided session works without them.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A full build compiles several hundred stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state retains every update id and soon outgrows the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applied to any session that reads a marketplace, without overriding values that are already set.
JOIN_SETTINGS = {
    # By default AQE does not split a skewed join partition when the next step groups by the join
    # key. The order join followed by the order rollup is exactly that case.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows sharing a key compress so well that the default skew thresholds miss a partition holding
    # a third of a table.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show that every
    # partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 16 * 2**20
_MAX_SHUFFLE_PARTITIONS = 50_000


def build_session(
    app_name: str = "lanecast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    merged_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=merged_settings)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def prepare_for_joins(spark: SparkSession, input_bytes: int) -> None:
    """Configure skew join handling and scale the shuffle partition count to the input size.

    Only AQE's initial partition count depends on the input size, and it is never lowered, so other
    queries in the session do not lose shuffle parallelism.
    """
    num_partitions = min(
        math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION), _MAX_SHUFFLE_PARTITIONS
    )
    for name, value in JOIN_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if num_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    ):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, num_partitions)


@contextmanager
def state_stores_by_core(spark: SparkSession) -> Iterator[None]:
    """Default to one state store partition per core for streams started in this context.

    A stream's shuffle partition count is fixed when it first starts. An explicitly configured count
    takes precedence, and the session's configuration is restored on exit.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
