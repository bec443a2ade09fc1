"""Stored aggregates, maintained incrementally from each batch's additions and retractions.

Monetary amounts are stored as fixed-point integers, so retractions are exact at any magnitude.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lanecast.columns import LATE
from lanecast.functions import exact
from lanecast.functions.times import month_label
from lanecast.operators.changes import (
    add_up,
    newest_versions,
    replaced_versions,
    superseding,
    unversioned,
)
from lanecast.operators.demand import DAILY_KEY, aggregate_by_day, with_mean_price
from lanecast.operators.lines import DELIVERED_STATUS, build_delivered_lines
from lanecast.operators.orders import roll_up_orders
from lanecast.operators.reshaping import union_by_name
from lanecast.operators.scorecards import compute_late_rates
from lanecast.sources import filesystem
from lanecast.sources.marketplace import Marketplace
from lanecast.sources.store import WHOLE_TABLE, TableFiles, TableStore, partitions_of
from lanecast.streaming.lookups import Lookup, Lookups
from lanecast.workspace import run_in_parallel, staged_briefly

# Updates applied since the last compaction, and the latest update per order as of that compaction.
APPLIED_TABLE = "applied_updates"
SETTLED_TABLE = "settled_updates"


@dataclass(frozen=True)
class Totals:
    """Definition of an aggregate table over delivered order lines.

    `tally` takes lines and any extra grouping columns, and returns integer aggregates by `keys`.
    `report` derives amounts, means and rates. Setting `date_column` partitions the table by month.
    """

    table: str
    tally: Callable[..., DataFrame]
    keys: Sequence[str]
    report: Callable[[DataFrame], DataFrame]
    date_column: str | None = None

    def add(self, store: TableStore, tallies: DataFrame) -> TableFiles:
        """Add `tallies` to the stored totals and write the result. The caller must commit it."""
        if self.date_column is None:
            return self._rewrite(store, tallies, [WHOLE_TABLE])
        month = month_label(col(self.date_column))
        if self.table not in store:
            return self._rewrite(store, tallies, [], month)
        with staged_briefly(store.spark, tallies, "tallies") as staged_df:
            return self._rewrite(
                store, staged_df, partitions_of(staged_df, month), month
            )

    def read(self, store: TableStore) -> DataFrame:
        return self.report(store.read(self.table))

    def _rewrite(
        self,
        store: TableStore,
        tallies: DataFrame,
        affected_partitions: Sequence[str],
        partition_col: Column | None = None,
    ) -> TableFiles:
        if self.table in store:
            tallies = union_by_name(
                [store.read(self.table, affected_partitions), tallies]
            )
        totals_df = add_up(tallies, self.keys)
        return store.write(
            self.table, totals_df, partition_col, replacing=affected_partitions
        )


class CorrectedTotals:
    """Maintains totals over the latest version of each order, handling out-of-order updates.

    When an order changes, its old lines are retracted and its new lines are added. Only applied
    updates are stored alongside the totals, in the same commit. Each batch scans the updates since
    the last `compact` and looks up everything else by key. The tables in `market` must not change
    after initialization.
    """

    def __init__(self, store: TableStore, market: Marketplace, totals: Totals):
        """Open the totals in `store`, initializing them from the orders in `market` if new."""
        self.store = store
        self._copies = filesystem.join(store.folder, "lookups")
        self._lookups = Lookups(market, self._copies)
        self._settled = self._open_settled()
        self._totals = totals
        if APPLIED_TABLE not in store:
            empty_log = store.write(APPLIED_TABLE, unversioned(market.orders).limit(0))
            initial_totals = totals.add(
                store, totals.tally(build_delivered_lines(market))
            )
            store.commit({APPLIED_TABLE: empty_log, totals.table: initial_totals})
        elif totals.table not in store:
            raise ValueError(f"The job in {store.folder} does not keep {totals.table}")

    def read(self) -> DataFrame:
        return self._totals.read(self.store)

    def apply(self, updates: DataFrame) -> None:
        """Apply and commit a batch of typed updates. This operation is idempotent."""
        self.store.commit(self.write(updates))

    def write(self, updates: DataFrame) -> dict[str, TableFiles]:
        """Write the changes from a batch of typed updates. The caller must commit them."""
        with (
            self._applied_to(updates) as applied_df,
            staged_briefly(
                self.store.spark, superseding(updates, applied_df), "new-versions"
            ) as new_df,
        ):
            if new_df.isEmpty():
                return {}
            with self._lookups.orders_of(new_df) as exported_df:
                log_files, totals_files = run_in_parallel(
                    self.store.spark,
                    lambda: self.store.write(APPLIED_TABLE, new_df),
                    lambda: self._corrected(
                        replaced_versions(new_df, applied_df, exported_df), new_df
                    ),
                )
        return {APPLIED_TABLE: log_files, self._totals.table: totals_files}

    def compact(self) -> None:
        """Compact applied updates to the latest per order, for batches to look up by key."""
        names = (name for name in (APPLIED_TABLE, SETTLED_TABLE) if name in self.store)
        logs = [self.store.read(name) for name in names]
        tables = {
            SETTLED_TABLE: newest_versions(union_by_name(logs)),
            APPLIED_TABLE: logs[0].limit(0),
        }
        self.store.commit(
            {name: self.store.rewrite(name, df) for name, df in tables.items()}
        )
        self._settled = self._open_settled()

    def _open_settled(self) -> Lookup | None:
        if SETTLED_TABLE not in self.store:
            return None
        folder = filesystem.join(self._copies, SETTLED_TABLE)
        return Lookup(self.store.read(SETTLED_TABLE), "order_id", folder)

    @contextmanager
    def _applied_to(self, updates: DataFrame) -> Iterator[DataFrame]:
        """Yield a superset of the updates already applied to the batch's orders."""
        recent_df = self.store.read(APPLIED_TABLE)
        if self._settled is None:
            yield recent_df
        else:
            with self._settled.matching(updates) as compacted_df:
                yield recent_df.unionByName(compacted_df)

    def _corrected(self, old_df: DataFrame, new_df: DataFrame) -> TableFiles:
        signed_df = old_df.withColumn("sign", lit(-1)).unionByName(
            new_df.withColumn("sign", lit(1))
        )
        delivered_df = signed_df.filter(col("order_status") == DELIVERED_STATUS)
        with self._lookups.around_orders(delivered_df) as market:
            deltas_df = self._totals.tally(
                build_delivered_lines(market, ["sign"]), "sign"
            )
            return self._totals.add(self.store, deltas_df)


def _band_column(column: str) -> Column:
    return exact.magnitude_band(col(column)).alias(f"{column}_band")


def _sum_units(column: str) -> Column:
    return F.sum(exact.to_fixed_point(col(column))).alias(f"{column}_units")


def _sum_amount(column: str) -> Column:
    return F.sum(exact.from_fixed_point(col(f"{column}_units"), col(f"{column}_band")))


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _aggregate_demand(lines: DataFrame, *also_by: str) -> DataFrame:
    amounts = ("price", "freight_value")
    return aggregate_by_day(
        lines, list(map(_sum_units, amounts)), [*map(_band_column, amounts), *also_by]
    )


def _report_demand(tallies: DataFrame) -> DataFrame:
    amounts = _sum_amount("price").alias("revenue"), _sum_amount("freight_value").alias(
        "freight_value"
    )
    daily_df = tallies.groupBy(*DAILY_KEY).agg(
        *_sum_columns("units_sold", "line_count"), *amounts
    )
    return with_mean_price(daily_df)


def _aggregate_states(lines: DataFrame, *also_by: str) -> DataFrame:
    """Aggregate by state, attributing each order's revenue to the single state in its rollup."""
    keys = ["order_id", *also_by]
    orders_df = roll_up_orders(lines, ["customer_state", LATE], keys)
    prices_df = lines.groupBy(*keys, _band_column("price")).agg(_sum_units("price"))
    revenue_groups = prices_df.join(orders_df, keys).groupBy(
        "customer_state", "price_band", *also_by
    )
    counts_df = orders_df.groupBy("customer_state", *also_by).agg(
        count("*").alias("orders"), F.sum(LATE).alias("late_orders")
    )
    return union_by_name([counts_df, revenue_groups.agg(*_sum_columns("price_units"))])


def _report_states(tallies: DataFrame) -> DataFrame:
    metrics = *_sum_columns("orders", "late_orders"), _sum_amount("price").alias(
        "revenue"
    )
    return compute_late_rates(tallies.groupBy("customer_state").agg(*metrics))


DAILY_DEMAND = Totals(
    table="daily_demand",
    tally=_aggregate_demand,
    keys=[*DAILY_KEY, "price_band", "freight_value_band"],
    report=_report_demand,
    date_column="date",
)
STATE_LATE_RATES = Totals(
    table="states",
    tally=_aggregate_states,
    keys=["customer_state", "price_band"],
    report=_report_states,
)
