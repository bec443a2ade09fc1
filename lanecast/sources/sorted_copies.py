"""Sorted Parquet copies of large tables, laid out for data skipping in point lookups.

Rows are sorted by key hash and written in very small pages. A filter on the hash then prunes at
three levels: partitions by folder name, row groups by their statistics, and pages by Parquet's page
index. A key lookup therefore reads one page from each of the few files in its partition, regardless
of table size. When files are added to the table, only the new files are read and sorted.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64

from lanecast.sources import filesystem
from lanecast.workspace import estimated_bytes

PAGE_ROWS = 32
# Limits read amplification: each key lookup reads a page from every part.
MOST_PARTS = 8

_HASH = "_key_hash"
_FLOOR = "hashes_from"
_PART = "copied_files"
_PART_NAME = re.compile(rf"{_PART}=(?P<start>\w+)-(?P<end>\w+)-\w+")
_FOLDER_BYTES = 64 * 2**20
_MAX_FOLDER_BITS = 16
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.page.size.row.check.min": PAGE_ROWS,
    "parquet.block.size": 2**20,
    # With dictionary encoding, reading a single page requires reading the entire dictionary.
    "parquet.enable.dictionary": False,
    "parquet.size.statistics.enabled": False,
    "parquet.columnindex.truncate.length": 8,
}

# Spark pushes an IN list down to Parquet as individual values up to this threshold. Above it, the
# page index sees only the min and max. Much longer predicate chains would overflow the stack.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_HASHES_PER_SCAN = 250


def key_hash(key: str) -> Column:
    return shiftrightunsigned(xxhash64(key), 1).alias(_HASH)


class SortedCopy:
    """An incrementally refreshed copy of `table` under `folder`, sorted by key hash.

    A copy is a sequence of parts. Each covers a contiguous range of source files, ordered by
    modification time, and is named after cumulative hashes of the file paths, sizes and timestamps
    at the start and end of that range. New files therefore become a new part, while a changed or
    deleted file invalidates its part and all later ones. If the number of parts would exceed
    `MOST_PARTS`, the last part is rewritten together with the new files.

    The table must be a deterministic, row-wise transformation of its source files. Stale and
    partially written parts are not deleted.
    """

    def __init__(self, table: DataFrame, key: str, folder: str):
        spark = table.sparkSession
        paths = [
            filesystem.join(folder, name) for name in _refresh_copy(table, key, folder)
        ]
        self._floors = [
            bounds for path in paths if (bounds := _list_lower_bounds(spark, path))
        ] or [[0]]
        schema_df = table.select("*", key_hash(key), key_hash(key).alias(_FLOOR))
        reader = (
            _create_read_session(spark)
            .read.schema(schema_df.schema)
            .option("basePath", folder)
        )
        self._rows = reader.parquet(*paths).drop(_PART)

    def fetch(self, hashes: Sequence[int]) -> DataFrame:
        """Return the rows whose `key_hash` is in `hashes`."""
        if not hashes:
            return self._rows.drop(_HASH, _FLOOR).limit(0)
        return self._scan(sorted(hashes)).drop(_HASH, _FLOOR)

    def _scan(self, hashes: Sequence[int]) -> DataFrame:
        """Scan sorted hashes in contiguous batches, so each partition is read by few scans."""
        if len(hashes) > _HASHES_PER_SCAN:
            split_index = (
                math.ceil(len(hashes) / _HASHES_PER_SCAN / 2) * _HASHES_PER_SCAN
            )
            return self._scan(hashes[:split_index]).union(
                self._scan(hashes[split_index:])
            )
        lower_bounds = {
            bounds[bisect_right(bounds, value) - 1]
            for bounds in self._floors
            for value in hashes
        }
        return self._rows.filter(
            f"{_in_predicate(_FLOOR, sorted(lower_bounds))} AND {_in_predicate(_HASH, hashes)}"
        )


def _in_predicate(column: str, values: Sequence[int]) -> str:
    return f"{column} IN ({', '.join(f'{value}L' for value in values)})"


def _list_lower_bounds(spark: SparkSession, part: str) -> list[int]:
    partition_specs = (
        name.partition("=") for name in filesystem.list_names(spark, part)
    )
    return sorted(
        int(bound) for column, _, bound in partition_specs if column == _FLOOR
    )


def _refresh_copy(table: DataFrame, key: str, folder: str) -> list[str]:
    """Update the copy and return the part names that cover each row of `table` exactly once."""
    spark = table.sparkSession
    files = filesystem.describe_files(spark, table.inputFiles())
    # A table without input files gets a random version, so it is always rewritten.
    file_hashes = [file.hash for file in files] or [uuid4().int]
    versions = [f"{value % 2**64:016x}" for value in accumulate(file_hashes, initial=0)]
    parts_by_end = _find_complete_parts(spark, folder, versions)
    if len(file_hashes) in parts_by_end:
        return list(parts_by_end.values())

    reused_ends = (
        list(parts_by_end)[: MOST_PARTS - 1]
        if parts_by_end and _has_file_metadata(table)
        else []
    )
    num_copied = max(reused_ends, default=0)
    size = estimated_bytes(table)
    if num_copied:
        modified_at, path = files[num_copied].age
        start_key = struct(
            lit(modified_at).cast("long").alias("written"), lit(path).alias("path")
        )
        table = table.filter(filesystem.file_sort_key() >= start_key)
        size = (
            size
            * sum(file.size for file in files[num_copied:])
            // sum(file.size for file in files)
        )
    part_name = f"{_PART}={versions[num_copied]}-{versions[-1]}-{uuid4().hex}"
    _write_sorted(table, key, size, filesystem.join(folder, part_name))
    return [*(parts_by_end[end] for end in reused_ends), part_name]


def _find_complete_parts(
    spark: SparkSession, folder: str, versions: list[str]
) -> dict[int, str]:
    """Return the names of contiguous, fully written parts, keyed by cumulative source file count."""
    file_counts = {version: count for count, version in enumerate(versions)}
    matches = filter(
        None, map(_PART_NAME.fullmatch, filesystem.list_names(spark, folder))
    )
    candidates = (
        part
        for part in matches
        if part["start"] in file_counts and part["end"] in file_counts
    )
    parts_by_end, num_copied = {}, 0
    for part in sorted(
        candidates,
        key=lambda part: (file_counts[part["start"]], -file_counts[part["end"]]),
    ):
        path = filesystem.join(folder, part.string)
        if file_counts[part["start"]] == num_copied and filesystem.is_complete(
            spark, path
        ):
            num_copied = file_counts[part["end"]]
            parts_by_end[num_copied] = part.string
    return parts_by_end


def _has_file_metadata(table: DataFrame) -> bool:
    """Return whether `table` exposes source file metadata, which is lost after an aggregation."""
    try:
        table.select(filesystem.file_sort_key())
    except AnalysisException:
        return False
    return True


def _write_sorted(table: DataFrame, key: str, size: int, path: str) -> None:
    partition_bits = min((size // _FOLDER_BYTES).bit_length(), _MAX_FOLDER_BITS)
    lower_bound = col(_HASH).bitwiseAND(2**63 - 2 ** (63 - partition_bits))
    hashed_df = table.select("*", key_hash(key)).withColumn(_FLOOR, lower_bound)
    # Rebalancing splits a skewed partition across many tasks, each of which sorts its own file.
    sorted_df = hashed_df.hint("rebalance", _FLOOR).sortWithinPartitions(_FLOOR, _HASH)
    sorted_df.write.options(**_PARQUET_OPTIONS).partitionBy(_FLOOR).parquet(path)


def _create_read_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's config and its own IN pushdown threshold.

    The caller's session is not modified.
    """
    read_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    read_session.conf.set(_IN_FILTER_THRESHOLD_SETTING, _HASHES_PER_SCAN)
    return read_session
