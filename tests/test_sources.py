"""Tests for CSV exports, the shared folder and the table store. Edge-case strings are synthetic."""

from __future__ import annotations

import csv
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from lanecast import workspace
from lanecast.sources.marketplace import (
    EXPORTS,
    export_marketplace_csv,
    read_marketplace,
    read_marketplace_csv,
)
from lanecast.sources.store import TableStore
from tests.comparing import assert_same_rows, sorted_rows
from tests.made_up import MarketplaceBuilder, table


def write_plain_csv(
    path: Path, rows: list[dict], columns: list[str], **options
) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=options.pop("encoding", "utf-8")) as file:
        writer = csv.DictWriter(file, columns, **options)
        writer.writeheader()
        writer.writerows(rows)


def test_csv_exports_match_parquet_tables(spark, awkward, tmp_path):
    export_marketplace_csv(spark, awkward, str(tmp_path))
    loaded = read_marketplace_csv(spark, str(tmp_path)).tables()
    for name, expected in read_marketplace(spark, awkward).tables().items():
        assert_same_rows(loaded[name], expected)


def test_external_csv_columns_are_read_by_header_name(spark, tmp_path):
    builder = (
        MarketplaceBuilder()
        .sale("o1")
        .sale("o2", price="12,50")
        .seller("s2", "BB", 'a "b", c')
    )
    for name, rows in builder.rows.items():
        if rows:
            reordered = ["note", *reversed(rows[0])]
            write_plain_csv(
                tmp_path / f"our_{name}.txt", rows, reordered, encoding="utf-8-sig"
            )

    loaded = read_marketplace_csv(
        spark, str(tmp_path), {n: f"our_{n}.txt" for n in builder.rows}
    )

    for name, expected in builder.open(spark, tmp_path / "parquet").tables().items():
        assert_same_rows(loaded.tables()[name], expected)


def test_error_lists_all_missing_exports(spark, tmp_path):
    for name in ("market_orders", "order_items", "products", "category_translation"):
        (tmp_path / f"{name}.csv").touch()
    with pytest.raises(
        FileNotFoundError, match=r"market_customers\.csv, .*sellers\.csv$"
    ):
        read_marketplace_csv(spark, str(tmp_path))


def test_error_lists_all_missing_columns(spark, tmp_path):
    for export in EXPORTS:
        columns = [
            name for name in export.parsers if name not in ("price", "seller_city")
        ]
        write_plain_csv(tmp_path / f"{export.name}.csv", [], columns)
    with pytest.raises(ValueError, match=r"order_items\.price, sellers\.seller_city$"):
        read_marketplace_csv(spark, str(tmp_path))


def test_staged_tables_are_written_to_shared_folder(spark):
    files = workspace.stage(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_staged_table_is_deleted_on_context_exit(spark):
    with workspace.staged_briefly(spark, spark.range(3), "numbers") as staged_df:
        folder = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staged_df.count() == 3 and folder.exists()
    assert not folder.exists() and folder.parent.exists()


def test_staging_scope_deletes_only_its_own_tables(spark):
    def stage_file() -> Path:
        files = workspace.stage(spark.range(3), "numbers").inputFiles()
        return Path(files[0].removeprefix("file://"))

    existing_file = stage_file()
    with workspace.staging_scope():
        scoped_files = workspace.run_in_parallel(spark, stage_file, stage_file)
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists() and stage_file().exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_local_session_temp_folder_is_deleted_on_exit():
    script = """
import os
from lanecast import session, workspace
folder = workspace._local_folder(session.build_session(master="local[1]"))
os.mkdir(os.path.join(folder, "result"))
print(folder)
"""
    root = Path(workspace.__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=root, text=True
    )
    assert not Path(stdout.splitlines()[-1]).exists()


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(spark, str(tmp_path))
    df = table(spark, "month string, n int", [("jan", 1), ("feb", 2), ("mar", 3)])
    store.commit({"counts": store.write("counts", df, col("month"))})
    return store


def test_write_is_visible_only_after_commit(spark, store):
    df = table(spark, "month string, n int", [("feb", 20)])
    pending_write = store.write("counts", df, col("month"), replacing=["feb", "mar"])
    assert sorted_rows(TableStore(spark, store.folder).read("counts"), "n") == [
        (1,),
        (2,),
        (3,),
    ]
    january_files = store.read("counts", ["jan"]).inputFiles()

    store.commit({"counts": pending_write}, batch_id=4)

    reopened = TableStore(spark, store.folder)
    assert sorted_rows(reopened.read("counts")) == [("feb", 20), ("jan", 1)]
    assert reopened.read("counts", ["jan"]).inputFiles() == january_files
    assert reopened.has_batch(4) and not reopened.has_batch(5)


def test_concurrent_writer_cannot_overwrite_commit(spark, store):
    concurrent_store = TableStore(spark, store.folder)
    store.commit({})
    with pytest.raises(FileExistsError):
        concurrent_store.commit({})


def test_unused_folders_lists_only_unreferenced_folders(store):
    assert store.unused_folders() == []
    original_file = store.read("counts").inputFiles()[0]
    empty_write = store.write(
        "counts", store.read("counts").limit(0), replacing=["jan", "feb", "mar"]
    )
    assert store.unused_folders() == []
    store.commit({"counts": empty_write})
    assert store.read("counts").count() == 0
    assert any(folder in original_file for folder in store.unused_folders())


def test_rewrite_compacts_appended_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for batch_id in range(1, 4):
        store.commit(
            {"log": store.write("log", spark.range(batch_id))}, batch_id=batch_id
        )
    store.commit({"log": store.rewrite("log", store.read("log").distinct())})
    assert len(store.read("log").inputFiles()) == 1 and len(store.unused_folders()) == 3
    assert sorted_rows(store.read("log")) == [(0,), (1,), (2,)] and store.has_batch(3)
