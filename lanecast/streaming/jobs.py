"""Structured Streaming jobs that write each micro-batch to their tables exactly once.

Spark replays the last micro-batch on restart. Each commit records its batch id, so a replayed batch
is detected and skipped. No job uses a watermark, so late-arriving rows are never dropped.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lanecast.columns import CATEGORY, LATE
from lanecast.models.delivery import LateDeliveryClassifier
from lanecast.operators import lines
from lanecast.operators.changes import (
    current_statuses,
    distinct_updates,
    latest_statuses,
)
from lanecast.session import state_stores_by_core
from lanecast.sources import filesystem
from lanecast.sources.feeds import Feed, land
from lanecast.sources.marketplace import Marketplace
from lanecast.sources.store import TableFiles, TableStore
from lanecast.streaming.lookups import Lookups
from lanecast.streaming.order_book import OrderBook
from lanecast.streaming.totals import (
    DAILY_DEMAND,
    STATE_LATE_RATES,
    CorrectedTotals,
    Totals,
)
from lanecast.workspace import run_in_parallel

logger = logging.getLogger(__name__)

# Weight and volume are excluded because their median imputation requires the full dataset.
STREAMED_LINE_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "customer_state",
    "seller_state",
    CATEGORY,
    "price",
    "freight_value",
    LATE,
    "purchase_date",
    *lines.DURATION_COLUMNS,
    "freight_ratio",
)


class StreamJob(ABC):
    """Base class for a streaming query and its output tables.

    All state is stored in `folder`, so a job created on the same folder resumes where it left off.

    Each micro-batch adds a folder to the tables it appends to. These tables are compacted every
    `compact_every` batches; set it to 0 to call `compact` manually while the stream is stopped.
    """

    output_mode = "append"
    appended_tables: Sequence[str] = ()
    compact_every = 200

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.store = TableStore(spark, filesystem.join(folder, "tables"))

    @abstractmethod
    def read_stream(self, feed: Feed) -> DataFrame:
        """Read `feed` as the streaming DataFrame whose micro-batches go to `write_batch`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame) -> dict[str, TableFiles]:
        """Write a micro-batch and return the updated table snapshots without committing them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last commit."""

    def compact(self) -> None:
        """Compact each appended table into a single folder without changing the job's results."""
        names = [name for name in self.appended_tables if name in self.store]
        self.store.commit(
            {name: self.store.rewrite(name, self._current(name)) for name in names}
        )

    def start(self, feed: Feed, **trigger: str | bool) -> StreamingQuery:
        """Start the query on `feed` with a Spark trigger, such as `processingTime='5 minutes'`."""
        writer = self.read_stream(feed).writeStream.foreachBatch(self._commit_once)
        writer = writer.option(
            "checkpointLocation", filesystem.join(self.folder, "checkpoint")
        )
        writer = writer.trigger(**trigger) if trigger else writer
        with state_stores_by_core(self.spark):
            return writer.outputMode(self.output_mode).start()

    def drain(self, feed: Feed) -> None:
        """Process everything that has arrived in `feed` since the last run, then stop."""
        self.start(feed, availableNow=True).awaitTermination()

    def replay(self, batches: Sequence[DataFrame]) -> DataFrame:
        """Backfill by writing `batches` to the job's own feed and draining it."""
        self.drain(land(self.spark, batches, filesystem.join(self.folder, "feed")))
        return self.result()

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.has_batch(batch_id):
            # A replayed batch must still be evaluated so stateful operators commit their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store.commit(self.write_batch(batch_df), batch_id)
            logger.info("Committed micro-batch %d in %s", batch_id, self.folder)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def _current(self, table: str) -> DataFrame:
        """Return the rows of an appended table that have not been superseded."""
        return self.store.read(table)


class _ItemJob(StreamJob):
    """Base class for jobs that join incoming items to the other five marketplace tables."""

    def __init__(self, marketplace: Marketplace, folder: str):
        super().__init__(marketplace.spark, folder)
        self.lookups = Lookups(marketplace, filesystem.join(folder, "lookups"))

    def read_stream(self, feed: Feed) -> DataFrame:
        return feed.items(self.spark)


class OrderLineStream(_ItemJob):
    """Appends delivered lines to `lines`, and all others to `rejected` with a rejection reason."""

    appended_tables = ("lines", "rejected")

    def write_batch(self, batch_df: DataFrame) -> dict[str, TableFiles]:
        with self.lookups.around_items(batch_df) as marketplace:
            validated_df = lines.validate_lines(
                marketplace, self.lookups.placed_orders_for(marketplace)
            )
            cached_df = validated_df.select(*STREAMED_LINE_COLUMNS, "reason").persist()
            try:
                cached_df.count()
                return self._write_both(cached_df)
            finally:
                cached_df.unpersist()

    def _write_both(self, validated_df: DataFrame) -> dict[str, TableFiles]:
        tables = {
            "lines": validated_df.filter(col("reason").isNull()).drop("reason"),
            "rejected": lines.get_rejected_lines(validated_df),
        }
        tasks = (partial(self.store.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_in_parallel(self.spark, *tasks)))

    def result(self) -> DataFrame:
        return self.store.read("lines")

    def rejected(self) -> DataFrame:
        return self.store.read("rejected")


class DailyDemandStream(_ItemJob):
    """Aggregates items into daily totals by order purchase date, however late they arrive."""

    def write_batch(self, batch_df: DataFrame) -> dict[str, TableFiles]:
        with self.lookups.around_items(batch_df) as marketplace:
            batch_totals_df = DAILY_DEMAND.tally(
                lines.build_delivered_lines(marketplace)
            )
            return {DAILY_DEMAND.table: DAILY_DEMAND.add(self.store, batch_totals_df)}

    def result(self) -> DataFrame:
        return DAILY_DEMAND.read(self.store)


class OrderStatusStream(StreamJob):
    """Tracks each updated order's current status in the state store and appends the changes."""

    output_mode = "update"
    appended_tables = ("statuses",)

    def read_stream(self, feed: Feed) -> DataFrame:
        return current_statuses(feed.updates(self.spark))

    def write_batch(self, batch_df: DataFrame) -> dict[str, TableFiles]:
        return {"statuses": self.store.write("statuses", batch_df)}

    def result(self) -> DataFrame:
        return self._current("statuses")

    def _current(self, table: str) -> DataFrame:
        return latest_statuses(self.store.read(table))


class OrderBookStream(StreamJob):
    """Merges updates into a stored copy of the exported orders, used as the input for rebuilds."""

    def __init__(self, marketplace: Marketplace, folder: str):
        super().__init__(marketplace.spark, folder)
        self.book = OrderBook(self.store, marketplace.orders)

    def read_stream(self, feed: Feed) -> DataFrame:
        return feed.updates(self.spark)

    def write_batch(self, batch_df: DataFrame) -> dict[str, TableFiles]:
        return self.book.write(batch_df)

    def result(self) -> DataFrame:
        return self.book.orders()

    def compact(self) -> None:
        self.book.compact()


class _CorrectionJob(StreamJob):
    """Base class for jobs that incrementally update `totals` from each order's latest version."""

    totals: Totals

    def __init__(self, marketplace: Marketplace, folder: str):
        super().__init__(marketplace.spark, folder)
        self.corrected = CorrectedTotals(self.store, marketplace, self.totals)

    def read_stream(self, feed: Feed) -> DataFrame:
        return feed.updates(self.spark)

    def write_batch(self, batch_df: DataFrame) -> dict[str, TableFiles]:
        return self.corrected.write(batch_df)

    def result(self) -> DataFrame:
        return self.corrected.read()

    def compact(self) -> None:
        self.corrected.compact()


class CorrectedDemandStream(_CorrectionJob):
    """Corrects daily demand as orders are delivered, moved or canceled."""

    totals = DAILY_DEMAND


class StateLateRateStream(_CorrectionJob):
    """Corrects each customer state's late rate and revenue as orders change."""

    totals = STATE_LATE_RATES


class ApprovalScoringStream(StreamJob):
    """Scores each approval event once, using its own values. Later updates never retract a score."""

    appended_tables = ("scores",)

    def __init__(
        self, marketplace: Marketplace, folder: str, model: LateDeliveryClassifier
    ):
        super().__init__(marketplace.spark, folder)
        self.lookups = Lookups(marketplace, filesystem.join(folder, "lookups"))
        self.model = model

    def read_stream(self, feed: Feed) -> DataFrame:
        approvals_df = feed.updates(self.spark).filter(
            col("order_status") == "approved"
        )
        return distinct_updates(approvals_df)

    def write_batch(self, batch_df: DataFrame) -> dict[str, TableFiles]:
        with self.lookups.around_orders(batch_df) as marketplace:
            approved_lines_df = lines.build_open_lines(marketplace, ["update_id"])
            scores_df = self.model.score_open(
                approved_lines_df, keys=["update_id", "order_id"]
            )
            return {"scores": self.store.write("scores", scores_df)}

    def result(self) -> DataFrame:
        return self.store.read("scores")
