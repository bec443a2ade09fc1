"""Check that merges and streams are unaffected by duplicates, out-of-order data and restarts."""

from __future__ import annotations

import os
import time

import pytest
from lanecast.cli import main
from lanecast.sources.store import TableStore
from lanecast.streaming import jobs, lookups, queries
from lanecast.streaming.order_book import OrderBook
from lanecast.streaming.totals import DAILY_DEMAND, STATE_LATE_RATES, CorrectedTotals
from tests.comparing import sorted_rows
from tests.made_up import MarketplaceBuilder, order_row


def fail_at_second_batch(monkeypatch: pytest.MonkeyPatch, after_commit: bool) -> None:
    """Inject a failure just before or after a stream commits its second batch to the store."""
    original_commit = TableStore.commit

    def failing_commit(store, written, batch_id=None):
        if batch_id != 1 or after_commit:
            original_commit(store, written, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(TableStore, "commit", failing_commit)


def make_book_and_totals(marketplace, base_dir) -> tuple[OrderBook, CorrectedTotals]:
    book_store, totals_store = (
        TableStore(marketplace.spark, str(base_dir / name))
        for name in ("book", "totals")
    )
    return OrderBook(book_store, marketplace.orders), CorrectedTotals(
        totals_store, marketplace, DAILY_DEMAND
    )


def test_adding_new_aggregate_to_existing_job_raises(spark, tmp_path):
    marketplace = MarketplaceBuilder().sale("o1").open(spark, tmp_path / "tables")
    store = CorrectedTotals(
        TableStore(spark, str(tmp_path / "job")), marketplace, DAILY_DEMAND
    ).store
    with pytest.raises(ValueError, match="does not keep states"):
        CorrectedTotals(store, marketplace, STATE_LATE_RATES)


def test_stream_command_ingests_files_added_since_last_run(spark, tmp_path):
    latest = (
        MarketplaceBuilder()
        .update(7, 5, order_row("o1", delivered=12))
        .update(6, 5, order_row("o1"))
    )
    stale = (
        MarketplaceBuilder()
        .update(9, 1, order_row("o1", status="created"))
        .update(6, 5, order_row("o1"))
    )
    folders = [
        MarketplaceBuilder().write(tmp_path / "static"),
        str(tmp_path / "feed"),
        str(tmp_path / "job"),
    ]
    # Backdate the second file by a month, since a copied file can keep an old modification time.
    for days_old, batch in {0: latest, 30: stale}.items():
        path = tmp_path / "feed" / f"{days_old}.parquet"
        batch.write_table("order_updates", path)
        os.utime(path, (time.time() - days_old * 86_400,) * 2)
        assert main(["stream", "order-status", *folders], spark) == 0
    status_df = jobs.OrderStatusStream(spark, folders[2]).result().drop("changed_at")
    assert sorted_rows(status_df) == [("o1", 7, "delivered", 3, 1, 2)]
