"""Incrementally updated Parquet tables with atomic multi-table commits.

An update writes only the affected partitions, to new folders, and becomes visible once a small
commit file references them. A failure at any point therefore leaves the previous snapshot intact,
and no write overwrites files that a reader or a retried task still needs.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from lanecast.sources import filesystem
from lanecast.workspace import ZSTD_OPTIONS

# The only partition of a table that is written without a partition expression.
WHOLE_TABLE = "all"

_PARTITION = "partition"


@dataclass(frozen=True)
class TableFiles:
    """A table snapshot: its DDL schema and the folders that hold each partition."""

    schema: str
    partitions: Mapping[str, list[str]]


class TableStore:
    """A single-writer store for the tables under `folder`.

    An instance sees the latest commit at the time it was opened, plus its own commits. Partition
    expressions must produce low-cardinality, path-safe strings, such as a month. Superseded folders
    are not deleted; `unused_folders` lists them for a retention job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._commits = 0
        self._tables: dict[str, TableFiles] = {}
        self.last_batch_id: int | None = None

        names = filesystem.list_names(spark, self._path("commits"))
        if versions := [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]:
            self._commits = max(versions)
            manifest = json.loads(
                filesystem.read_text(spark, self._commit_path(self._commits))
            )
            self._tables = {
                name: TableFiles(**files) for name, files in manifest["tables"].items()
            }
            self.last_batch_id = manifest["last_batch_id"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed."""
        return self.last_batch_id is not None and batch_id <= self.last_batch_id

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows of `table`, optionally restricted to `partitions`."""
        if table not in self:
            raise LookupError(f"No table {table!r} has been committed in {self.folder}")
        files = self._tables[table]
        selected = files.partitions if partitions is None else partitions
        paths = [
            self._path(path)
            for name in selected
            for path in files.partitions.get(name, [])
        ]
        return self.spark.read.schema(files.schema).parquet(*paths)

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition: Column | None = None,
        replacing: Collection[str] = (),
    ) -> TableFiles:
        """Stage an uncommitted snapshot that drops the `replacing` partitions and appends `rows`."""
        folder = f"{table}/{self._commits + 1:08d}-{uuid4().hex}"
        if partition is None:
            output_df = rows.withColumn(_PARTITION, lit(WHOLE_TABLE))
        else:
            # Rebalancing gives a small partition one file, and spreads a large one over many tasks.
            output_df = rows.withColumn(_PARTITION, partition).hint(
                "rebalance", _PARTITION
            )
        output_df.write.options(**ZSTD_OPTIONS).partitionBy(_PARTITION).parquet(
            self._path(folder)
        )

        old_partitions = self._tables[table].partitions if table in self else {}
        new_partitions = {
            name: list(paths)
            for name, paths in old_partitions.items()
            if name not in replacing
        }
        for entry in filesystem.list_names(self.spark, self._path(folder)):
            column, _, name = entry.partition("=")
            if column == _PARTITION:
                new_partitions.setdefault(name, []).append(f"{folder}/{entry}")
        return TableFiles(
            ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes), new_partitions
        )

    def rewrite(self, table: str, rows: DataFrame) -> TableFiles:
        """Stage a full overwrite of an unpartitioned table, rebalancing to even out file sizes."""
        return self.write(table, rows.hint("rebalance"), replacing=[WHOLE_TABLE])

    def commit(
        self, staged_tables: Mapping[str, TableFiles], batch_id: int | None = None
    ) -> None:
        """Atomically commit `staged_tables`, recording the micro-batch they came from."""
        tables = {**self._tables, **staged_tables}
        last_batch_id = self.last_batch_id if batch_id is None else batch_id
        manifest = {
            "last_batch_id": last_batch_id,
            "tables": {name: asdict(files) for name, files in tables.items()},
        }
        filesystem.create_text(
            self.spark, self._commit_path(self._commits + 1), json.dumps(manifest)
        )
        self._commits, self._tables, self.last_batch_id = (
            self._commits + 1,
            tables,
            last_batch_id,
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or abandoned writes that no current table references."""
        unused = []
        for table, files in self._tables.items():
            referenced = {
                path.split("/")[1]
                for paths in files.partitions.values()
                for path in paths
            }
            folders = filesystem.list_names(self.spark, self._path(table))
            candidates = [
                name for name in folders if int(name.split("-")[0]) <= self._commits
            ]
            unused += [
                self._path(table, name) for name in candidates if name not in referenced
            ]
        return unused

    def _path(self, *names: str) -> str:
        return filesystem.join(self.folder, *names)

    def _commit_path(self, version: int) -> str:
        return self._path("commits", f"{version:08d}.json")


def partitions_of(rows: DataFrame, partition: Column) -> list[str]:
    """Return the distinct partition values in `rows`."""
    return [name for (name,) in rows.select(partition).distinct().collect()]
