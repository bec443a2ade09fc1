"""A merge-on-read order table that returns the latest version of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanecast.operators.changes import apply_updates, newest_versions, unversioned
from lanecast.sources.store import TableFiles, TableStore

ORDERS_TABLE = "orders"
VERSIONS_TABLE = "order_versions"


class OrderBook:
    """Upserts order updates idempotently, regardless of arrival order.

    An order's latest update replaces all its exported rows. A merge appends the latest version of
    each order in the batch without reading stored data, so its cost depends only on the batch size.
    Versions are deduplicated at read time.
    """

    def __init__(self, store: TableStore, exported_df: DataFrame):
        """Open the order table in `store`, initializing it from the typed `exported_df` if new."""
        self.store = store
        if ORDERS_TABLE not in store:
            store.commit(
                {ORDERS_TABLE: store.write(ORDERS_TABLE, unversioned(exported_df))}
            )

    def orders(self) -> DataFrame:
        """Return the typed orders, with null `update_id` and `changed_at` if never updated."""
        exported_df = self.store.read(ORDERS_TABLE)
        if VERSIONS_TABLE not in self.store:
            return exported_df
        return apply_updates(exported_df, self.store.read(VERSIONS_TABLE))

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of typed updates atomically. An interruption leaves the table unchanged."""
        self.store.commit(self.write(updates))

    def write(self, updates: DataFrame) -> dict[str, TableFiles]:
        """Write the changes from a batch of typed updates. The caller must commit them."""
        return {
            VERSIONS_TABLE: self.store.write(VERSIONS_TABLE, newest_versions(updates))
        }

    def compact(self) -> None:
        """Compact the appended versions into one folder, keeping only the latest per order."""
        if VERSIONS_TABLE in self.store:
            latest_df = newest_versions(self.store.read(VERSIONS_TABLE))
            self.store.commit(
                {VERSIONS_TABLE: self.store.rewrite(VERSIONS_TABLE, latest_df)}
            )
