"""Shared conventions and helpers for document tables with `doc_id` and `text` columns.

Null text is treated as empty. Ids may be null or duplicated, so they are never used as a unique
key. Operators first project their input to the columns they need. Those that return input rows
wrap each row in a struct, so the caller's columns cannot collide with intermediate columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from lanecast.sources.filesystem import join
from lanecast.workspace import estimated_bytes, stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_THRESHOLD_KEY = "spark.lanecast.lookup.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 2 * 2**20
_SALT_BUCKETS = 256

# Spark's minimum file split size. Row groups are never split.
_SMALLEST_SPLIT = 4 * 2**20
_BYTES_WORTH_A_TASK = 2**20

# Small row groups keep a reader's batch of long texts within an executor's memory.
_TEXT_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 * 2**20)}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning it if the scan would leave cores idle."""
    docs = read_table(spark, folder, "documents")
    cores = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(docs)
    num_partitions = min(size_bytes // _BYTES_WORTH_A_TASK, cores)
    if (
        size_bytes >= cores * _SMALLEST_SPLIT
        or len(docs.inputFiles()) >= num_partitions
    ):
        return docs
    return docs.repartition(num_partitions)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced, for tasks that decode it."""
    return make_valid_utf8(text()).alias("text")


def text_key() -> Column:
    """Hash the text to distinguish rows with the same id but different text."""
    return xxhash64(text()).alias("text_key")


def row_struct() -> Column:
    return struct("*").alias("row")


def row_hash() -> Column:
    """Hash the `row_struct` column, casting it to a string because Spark cannot hash maps."""
    return xxhash64(col("row").cast("string"))


def words(text_col: Column) -> Column:
    return regexp_extract_all(text_col, lit(WORD_PATTERN), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` is `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def stage_texts(rows: DataFrame, label: str) -> DataFrame:
    """Stage a table whose rows contain full texts or their token ids."""
    return stage(rows, label, **_TEXT_TABLE_OPTIONS)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a staged `lookup` on null-safe `keys`, which may be heavily skewed.

    The lookup is broadcast if its file size is within the `BROADCAST_THRESHOLD_KEY` setting.
    Otherwise keys are salted with the hash `spread_by`, and the lookup is replicated only for the
    salts that occur.
    """
    threshold = int(
        rows.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    if estimated_bytes(lookup) <= threshold:
        return join_null_safe(rows, broadcast(lookup), keys, how)
    salted = rows.withColumn("_salt", pmod(spread_by, _SALT_BUCKETS))
    salted_lookup = join_null_safe(
        salted.select(*keys, "_salt").distinct(), lookup, keys
    )
    return join_null_safe(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating null keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
