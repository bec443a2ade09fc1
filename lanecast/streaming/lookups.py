"""Join a batch to large static tables at a cost proportional to the batch size.

Each table is read using one of three equivalent strategies:

- Few keys: fetch only the matching pages from a sorted copy. The copy is created lazily and stored
  in the job's folder, so it is reused after a restart. Any files added to the table in the meantime
  are appended to the copy incrementally.
- Too many keys for point lookups: scan the table and filter it by key, without shuffling it.
- Batch comparable in size to the table, as in a backfill: join to the full table.

Fetched or filtered rows are staged so that Spark has accurate size statistics for join planning.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from lanecast.operators.changes import rows_matching
from lanecast.operators.lines import prepare_orders_for_validation
from lanecast.sources import filesystem
from lanecast.sources.marketplace import Marketplace
from lanecast.sources.sorted_copies import SortedCopy, key_hash
from lanecast.workspace import (
    ZSTD_OPTIONS,
    estimated_bytes,
    fits_broadcast,
    run_in_parallel,
    stage,
    staged_briefly,
)

# Lookup key hashes are embedded in the query plan, at eight bytes each.
MAX_LOOKUP_KEYS = 100_000
# Minimum table bytes per key for a lookup to read only a small fraction of the table.
_BYTES_PER_KEY = 8 * 2**10
# Above _FEW_KEYS, a lookup is faster than a scan only with this many table bytes per extra key.
_FEW_KEYS = 1_000
_BYTES_PER_FURTHER_KEY = 96 * 2**10
# Pre-filtering is only worth its overhead when the table-to-batch size ratio exceeds this.
_TABLE_TO_BATCH_RATIO = 4

_JOIN_KEYS = {
    "orders": "order_id",
    "items": "order_id",
    "customers": "customer_id",
    "sellers": "seller_id",
    "products": "product_id",
}
# Maps each dimension table to the fact table that references it.
_DIMENSIONS = {"customers": "orders", "sellers": "items", "products": "items"}


class Lookup:
    """A lookup table queried by `key`, with its sorted copy stored under `folder`."""

    def __init__(self, table: DataFrame, key: str, folder: str):
        self._table = table
        self._key = key
        self._folder = folder

    def matching(self, batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Return a context manager yielding a superset of the rows whose key is in `batch_df`."""
        if not _is_much_larger(self._table, batch_df):
            return nullcontext(self._table)
        limit = _lookup_key_limit(estimated_bytes(self._table))
        [hashes] = (
            batch_df.select(key_hash(self._key))
            .distinct()
            .limit(limit + 1)
            .toArrow()
            .columns
        )
        if len(hashes) <= limit:
            matched_df = self._copy.fetch(hashes.to_pylist())
        elif fits_broadcast(self._table):
            return nullcontext(self._table)
        else:
            matched_df = rows_matching(self._table, batch_df, self._key)
        return staged_briefly(self._table.sparkSession, matched_df, f"by-{self._key}")

    @cached_property
    def _copy(self) -> SortedCopy:
        return SortedCopy(self._table, self._key, self._folder)


class Lookups:
    """A job's static lookup tables, with their sorted copies stored under `folder`."""

    def __init__(self, market: Marketplace, folder: str):
        self._market = market
        self._tables = {
            name: Lookup(getattr(market, name), key, filesystem.join(folder, name))
            for name, key in _JOIN_KEYS.items()
        }

    @contextmanager
    def around_items(self, items_df: DataFrame) -> Iterator[Marketplace]:
        """Yield the marketplace for a batch of items, pre-filtering related tables where useful."""
        with ExitStack() as stack:
            yield self._around(stack, "items", items_df, "orders")

    @contextmanager
    def around_orders(self, orders_df: DataFrame) -> Iterator[Marketplace]:
        """Yield the marketplace for a batch of orders, staging the batch to compute it only once."""
        with ExitStack() as stack:
            batch_df = stack.enter_context(
                staged_briefly(self._market.spark, orders_df, "batch-orders")
            )
            yield self._around(stack, "orders", batch_df, "items")

    def orders_of(self, batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Look up exported orders by the batch's order IDs. The result may include other orders."""
        return self._tables["orders"].matching(batch_df)

    def placed_orders_for(self, batch_market: Marketplace) -> DataFrame | None:
        """Return the prepared orders, staged once, if the batch joins to all orders; else None."""
        return (
            self._placed_orders if batch_market.orders is self._market.orders else None
        )

    @cached_property
    def _placed_orders(self) -> DataFrame:
        return stage(
            prepare_orders_for_validation(self._market), "placed-orders", **ZSTD_OPTIONS
        )

    def _around(
        self, stack: ExitStack, name: str, batch_df: DataFrame, join_table: str
    ) -> Marketplace:
        tables = {name: batch_df}

        def prefilter(table: str, fact_table: str) -> None:
            tables[table] = stack.enter_context(
                self._tables[table].matching(tables[fact_table])
            )

        prefilter(join_table, name)
        run_in_parallel(
            self._market.spark,
            *(partial(prefilter, *pair) for pair in _DIMENSIONS.items()),
        )
        return replace(self._market, **tables)


def _lookup_key_limit(table_bytes: int) -> int:
    break_even_keys = _FEW_KEYS + table_bytes // _BYTES_PER_FURTHER_KEY
    return min(table_bytes // _BYTES_PER_KEY, break_even_keys, MAX_LOOKUP_KEYS)


def _is_much_larger(table: DataFrame, batch_df: DataFrame) -> bool:
    return estimated_bytes(table) > _TABLE_TO_BATCH_RATIO * estimated_bytes(batch_df)
