"""Small marketplace datasets for tests. All IDs, locations and corrupted values are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanecast.sources.marketplace import EXPORTS, ORDERS, Marketplace, read_marketplace

START = datetime(2024, 1, 1)

_UNUSED_COLUMNS = {
    "order_items": ["shipping_limit_date"],
    "market_customers": ["customer_unique_id", "customer_zip_code_prefix"],
    "sellers": ["seller_zip_code_prefix"],
}
_SCHEMAS = {
    **{
        export.name: [
            (column, pa.string())
            for column in [*export.parsers, *_UNUSED_COLUMNS.get(export.name, [])]
        ]
        for export in EXPORTS
    },
    "order_updates": [
        ("update_id", pa.int64()),
        ("changed_at", pa.timestamp("us")),
        ("received_at", pa.timestamp("us")),
        *((column, pa.string()) for column in ORDERS.parsers),
    ],
    "planning_scenarios": [
        ("scenario", pa.string()),
        *(
            (f"{name}_multiplier", pa.float64())
            for name in ("demand", "freight", "service")
        ),
    ],
}

EDGE_CASE_TEXT = [
    'quoted "name", with comma',
    "back\\slash\\",
    'escaped \\" quote',
    "two\nlines",
    "carriage\rreturn",
    "windows\r\nbreak",
    "  padded  ",
    " ",
    "#hash",
    '"',
    '""',
    "null",
    "café",
    "café",
    "\U0001f4e6 parcel",
    "～ wide",
    "tab\there",
]
INVALID_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-01-05",
    "9999-12-31 00:00:00",
    "soon",
    "",
    None,
]
INVALID_NUMBERS = ["12,50", "NaN", "inf", "350 g", " ", "", None]


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def at(days: float) -> str:
    """Return the timestamp `days` days after `START`, in the export format."""
    return f"{START + timedelta(seconds=round(days * 86400)):%Y-%m-%d %H:%M:%S}"


def order_row(
    order_id, bought=0, delivered=5, promised=10, customer="c1", **overrides
) -> dict:
    """Build an order row, with status "delivered" by default.

    Numeric times are day offsets from `START`; strings are exported unchanged.
    """
    approved = overrides.get("approved", bought)
    times = (bought, approved, approved, delivered, promised)
    timestamps = [at(time) if isinstance(time, int | float) else time for time in times]
    return dict(
        zip(
            ORDERS.parsers,
            [order_id, customer, overrides.get("status", "delivered"), *timestamps],
        )
    )


class MarketplaceBuilder:
    """Builder for marketplace test data. Always includes customer c1, seller s1 and product p1."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {table_name: [] for table_name in _SCHEMAS}
        self.customer("c1", "AA")
        self.seller("s1", "AA")
        self.product("p1", "spiele")
        self.translation("spiele", "toys")

    def order(self, order_id, *times, **overrides) -> MarketplaceBuilder:
        return self._add(
            "market_orders", *order_row(order_id, *times, **overrides).values()
        )

    def item(
        self,
        order_id,
        item_number="1",
        price="10",
        freight="2",
        product="p1",
        seller="s1",
    ) -> MarketplaceBuilder:
        return self._add(
            "order_items", order_id, item_number, product, seller, price, freight
        )

    def sale(
        self, order_id, bought=0, price="10", product="p1", **overrides
    ) -> MarketplaceBuilder:
        """Add a single-item order, by default delivered in five days and promised within ten."""
        default_times = {"delivered": bought + 5, "promised": bought + 10}
        self.order(order_id, bought, **(default_times | overrides))
        return self.item(order_id, price=price, product=product)

    def customer(self, customer_id, state, city="Town") -> MarketplaceBuilder:
        return self._add(
            "market_customers", customer_id, state, city, "person", "00000"
        )

    def seller(self, seller_id, state, city="Town") -> MarketplaceBuilder:
        return self._add("sellers", seller_id, state, city)

    def product(
        self, product_id, category, weight="100", dimensions=("2", "3", "4")
    ) -> MarketplaceBuilder:
        return self._add("products", product_id, category, weight, *dimensions)

    def translation(self, local_name, english_name) -> MarketplaceBuilder:
        return self._add("category_translation", local_name, english_name)

    def update(
        self, update_id, changed, order: dict, received=None
    ) -> MarketplaceBuilder:
        timestamps = (
            START + timedelta(days) for days in (changed, received or changed)
        )
        return self._add("order_updates", update_id, *timestamps, *order.values())

    def scenario(self, name, demand, freight, service) -> MarketplaceBuilder:
        return self._add("planning_scenarios", name, demand, freight, service)

    def write(self, folder: Path) -> str:
        folder.mkdir(parents=True, exist_ok=True)
        for table_name in self.rows:
            self.write_table(table_name, folder / f"{table_name}.parquet")
        return str(folder)

    def write_table(self, table_name: str, path: Path) -> None:
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(
                self.rows[table_name], pa.schema(_SCHEMAS[table_name])
            ),
            path,
        )

    def open(self, spark: SparkSession, folder: Path) -> Marketplace:
        return read_marketplace(spark, self.write(folder))

    def _add(self, table_name: str, *values) -> MarketplaceBuilder:
        columns = [column for column, _ in _SCHEMAS[table_name]]
        self.rows[table_name].append(dict(zip(columns, values)))
        return self


def make_dirty_marketplace(
    seed: int = 0, num_orders: int = 600, num_days: int = 130
) -> MarketplaceBuilder:
    """Generate a marketplace with frequent data quality issues of every kind, ties and hot keys.

    A third of the orders share the purchase timestamp at the training split boundary, and a third
    of the items belong to a single order.
    """
    rng = random.Random(seed)
    builder = MarketplaceBuilder()

    def maybe_replace(value, replacements, rate=0.04):
        return rng.choice(replacements) if rng.random() < rate else value

    def make_foreign_key(prefix, count):
        unmatched_keys = [None, "", "nowhere", f"{prefix.upper()}1"]
        return maybe_replace(f"{prefix}{rng.randrange(count)}", unmatched_keys)

    def make_amount(scale):
        edge_cases = [
            "0",
            "-3.5",
            " 7.25 ",
            "1.2E1",
            "5.",
            ".5",
            "0.125",
            *INVALID_NUMBERS,
        ]
        return maybe_replace(f"{rng.uniform(0.2, 2) * scale:.2f}", edge_cases, 0.2)

    def make_location():
        states = ["TQ", "TQ", "TQ", "KQ", "tq", "TQ ", "～", "\U0001f4e6"]
        city = maybe_replace("Town", [None, "", *EDGE_CASE_TEXT], 0.7)
        return maybe_replace(rng.choice(states), [None, ""]), city

    def make_order_version(order_id):
        bought = maybe_replace(
            rng.randrange(num_days * 24) / 24, [int(num_days * 0.8) + 0.5], 1 / 3
        )
        statuses = [
            "approved",
            "approved",
            "shipped",
            "created",
            "canceled",
            "Delivered",
            "",
            None,
        ]
        return order_row(
            order_id,
            bought=maybe_replace(bought, INVALID_TIMESTAMPS),
            approved=maybe_replace(
                bought + rng.randrange(-3, 40) / 24, INVALID_TIMESTAMPS, 0.2
            ),
            delivered=maybe_replace(bought + rng.randrange(-1, 14), INVALID_TIMESTAMPS),
            promised=maybe_replace(
                int(bought) + rng.randrange(-1, 22), INVALID_TIMESTAMPS
            ),
            customer=make_foreign_key("c", 60),
            status=maybe_replace("delivered", statuses, 0.2),
        )

    for n in [*range(60), *range(5)]:
        builder.customer(f"c{n}", *make_location())
    for n in [*range(14), *range(3)]:
        builder.seller(f"s{n}", *make_location())
    for n in [*range(30), *range(3)]:
        category = maybe_replace(
            rng.choice(["spiele", "buch", "garn", "tee", "leer"]), [None, "", "Tee"]
        )
        builder.product(
            f"p{n}", category, make_amount(900), [make_amount(20) for _ in range(3)]
        )
    builder.customer("", "KQ").seller("", "KQ").product("", "buch").product(
        "gift", "gratis"
    )
    builder.translation("buch", "books").translation("buch", "Books").translation(
        "leer", None
    )
    builder.translation("garn", 'yarn, "fine"').translation("", "blank").translation(
        "gratis", "gifts"
    )

    for n in range(num_orders):
        for _ in range(maybe_replace(1, [0, 2, 3], 0.1)):
            builder.rows["market_orders"].append(make_order_version(f"o{n}"))
    builder.order("hot", num_days // 2, num_days // 2 + 3, num_days // 2 + 9).order(
        "", 1, 2, 3
    )
    for _ in range(3 * num_orders):
        order_id = maybe_replace(
            f"o{rng.randrange(num_orders)}", ["hot"] * 20 + ["", "lost"], 1 / 3
        )
        n = maybe_replace(
            str(rng.randint(1, 3)), ["2.0", "02", "2.5", "x", "-1", "3e9", None], 0.15
        )
        product = maybe_replace(make_foreign_key("p", 30), ["gift"])
        price = (
            maybe_replace("0", ["4"], 0.15) if product == "gift" else make_amount(60)
        )
        builder.item(
            order_id, n, price, make_amount(12), product, make_foreign_key("s", 14)
        )

    for update_id in range(num_orders // 2):
        order_id = maybe_replace(
            f"o{rng.randrange(num_orders // 3)}", ["", "lost", "hot"]
        )
        changed = rng.randrange(8)
        builder.update(
            update_id,
            changed,
            make_order_version(order_id),
            received=changed + rng.randrange(1, 9),
        )
    for table_name in ("market_orders", "order_items", "order_updates"):
        builder.rows[table_name] += rng.sample(
            builder.rows[table_name], len(builder.rows[table_name]) // 20
        )
        rng.shuffle(builder.rows[table_name])

    builder.scenario("Steady", 1, 1, 1).scenario("Shutdown, (total)", 0, 0.5, 2)
    builder.scenario("Refunds", -1, 1.5, -0.5).scenario("Unknown", math.nan, 1, 1)
    return builder.scenario("Boundless", 1, math.inf, 1)
