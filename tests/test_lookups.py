"""Tests that batches prune their reads of static tables and restarts reuse the sorted copies."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, md5, upper, when

from lanecast.operators.lines import validate_lines
from lanecast.sources import sorted_copies
from lanecast.sources.sorted_copies import PAGE_ROWS, SortedCopy, key_hash
from lanecast.streaming import lookups
from lanecast.streaming.jobs import OrderLineStream
from tests.comparing import assert_same_rows, sorted_rows


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows its Parquet scans output before Spark filters."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (scans.apply(idx).metrics() for idx in range(scans.size()))
    return sum(scan_metrics.apply("numOutputRows").value() for scan_metrics in metrics)


def collect_key_hashes(df: DataFrame) -> list[int]:
    return [value for (value,) in df.select(key_hash("key")).distinct().collect()]


def round_trip_parquet(df: DataFrame, folder: Path) -> DataFrame:
    df.write.mode("append").parquet(str(folder))
    return df.sparkSession.read.parquet(str(folder))


def parquet_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_lookup_scans_at_most_one_page_per_key_despite_skew(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sorted_copies, "_FOLDER_BYTES", 2**21)
    key = when(col("id") % 3 > 0, md5(col("id").cast("string"))).otherwise("hot")
    source_df = round_trip_parquet(
        spark.range(600_000).withColumn("key", key), tmp_path / "table"
    )
    sorted_copy = SortedCopy(source_df, "key", str(tmp_path / "copies"))
    assert len(list(tmp_path.glob("copies/*/hashes_from=*"))) > 4

    for key_count in (100, 1_000):
        expected = source_df.filter(col("id") % (600_000 // key_count) == 1)
        assert_same_rows(sorted_copy.fetch(collect_key_hashes(expected)), expected)
        assert (
            key_count
            <= count_scanned_rows(sorted_copy.fetch(collect_key_hashes(expected)))
            <= key_count * PAGE_ROWS
        )
    assert (
        sorted_copy.fetch(collect_key_hashes(source_df.filter("id = 0"))).count()
        == 200_000
    )
    assert (
        sorted_copy.fetch([]).count() == sorted_copy.fetch([0, 2**63 - 1]).count() == 0
    )


def test_copy_is_rebuilt_only_if_incomplete_or_source_changed(spark, tmp_path):
    def fetch_rows() -> list[tuple]:
        source_df = spark.read.parquet(str(tmp_path / "a table"))
        return sorted_rows(
            SortedCopy(source_df, "key", str(tmp_path / "copies")).fetch(
                collect_key_hashes(keys)
            )
        )

    def list_copies() -> list[Path]:
        return list(tmp_path.glob("copies/*"))

    keys = spark.range(2).select(col("id").cast("string").alias("key"))
    round_trip_parquet(keys.limit(0), tmp_path / "a table")
    assert fetch_rows() == fetch_rows() == [] and len(list_copies()) == 1
    (list_copies()[0] / "_SUCCESS").unlink()
    assert fetch_rows() == [] and len(list_copies()) == 2
    round_trip_parquet(keys, tmp_path / "a table")
    assert fetch_rows() == fetch_rows() == [("0",), ("1",)] and len(list_copies()) == 3


class GrowingTable:
    """Test table that counts rows scanned to refresh its copy. All files use the same ten keys."""

    def __init__(self, spark, folder: Path, monkeypatch):
        self.spark = spark
        self.folder = folder / "a table"
        self.copies = folder / "copies"
        self._write = sorted_copies._write_sorted
        monkeypatch.setattr(sorted_copies, "_write_sorted", self._recording)

    def add(self, name: str, row_count: int, written: int) -> None:
        path = self.folder / f"{name}.parquet"
        keys = [str(idx % 10) for idx in range(row_count)]
        self.folder.mkdir(exist_ok=True)
        schema = pa.schema({"key": pa.string(), "file": pa.string()})
        pq.write_table(pa.table([keys, [name] * row_count], schema=schema), path)
        os.utime(path, (written, written))

    def rows_read_to_copy(self) -> int:
        """Open the copy, assert it matches the source, and return the source rows scanned."""
        source_df, self._scanned = self.spark.read.parquet(str(self.folder)), 0
        source_df = source_df.select("key", upper("file").alias("file"))
        assert_same_rows(
            SortedCopy(source_df, "key", str(self.copies)).fetch(
                collect_key_hashes(source_df)
            ),
            source_df,
        )
        return self._scanned

    def _recording(self, df: DataFrame, *args) -> None:
        self._scanned += count_scanned_rows(df)
        self._write(df, *args)


def test_incremental_copy_reads_only_new_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sorted_copies, "_FOLDER_BYTES", 2**9)
    table = GrowingTable(spark, tmp_path, monkeypatch)
    table.add("a", 500, written=100)
    table.add("b", 500, written=100)
    assert table.rows_read_to_copy() == 1_000
    initial_mtimes = parquet_file_mtimes(table.copies)
    table.add("c as old as b", 30, written=100)
    assert (table.rows_read_to_copy(), table.rows_read_to_copy()) == (30, 0)
    table.add("empty", 0, written=200)
    assert table.rows_read_to_copy() == 0
    table.add("0 first by name", 7, written=300)
    assert table.rows_read_to_copy() == 7
    assert initial_mtimes.items() <= parquet_file_mtimes(table.copies).items()


def test_changed_file_invalidates_its_part_and_later_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sorted_copies, "MOST_PARTS", 2)
    table = GrowingTable(spark, tmp_path, monkeypatch)
    for idx, (name, row_count, expected_scanned) in enumerate(
        [("a", 900, 900), ("b", 20, 20), ("c", 3, 23)], 1
    ):
        table.add(name, row_count, idx * 100)
        assert table.rows_read_to_copy() == expected_scanned
    assert table.rows_read_to_copy() == 0
    table.add("b", 40, written=201)
    assert table.rows_read_to_copy() == 43
    (table.folder / "c.parquet").unlink()
    assert table.rows_read_to_copy() == 40
    table.add("dated before all others", 5, written=50)
    assert table.rows_read_to_copy() == 945


def test_source_aggregated_across_files_is_copied_in_full(spark, tmp_path):
    keys = spark.range(1).select(col("id").alias("key"))
    for append_count in (1, 2):
        counts = round_trip_parquet(keys, tmp_path / "table").groupBy("key").count()
        sorted_copy = SortedCopy(counts, "key", str(tmp_path / "copies"))
        assert sorted_rows(sorted_copy.fetch(collect_key_hashes(keys))) == [
            (0, append_count)
        ]
