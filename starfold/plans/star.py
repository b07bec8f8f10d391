"""The star schema as lazily cleaned DataFrames, plus the broadcast decisions for its joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators import cleaning
from starfold.operators.joins import has_at_most
from starfold.session import broadcast_row_limit
from starfold.sources.feeds import read_feed

# Only these dimensions may be broadcast. Users, cards and sale times grow with the fact (one
# sale-time row per sale), so they always take a shuffle join; adaptive execution may still switch
# one to a broadcast at run time when its measured size is small.
BROADCASTABLE = ("dim_products", "dim_store_details")


class Star:
    """The six star tables, built on first use. Nothing is computed until an action runs on a report.

    ``bounds`` maps a dimension to a DataFrame with at least as many rows (its raw feed: a cleaner
    never adds rows). A bound is counted without reading any column (Parquet answers from its file
    footers); a dimension without a bound is probed with ``limit(max + 1).count()``.
    """

    NAMES = ("dim_users", "dim_card_details", "dim_store_details", "dim_products", "dim_date_times", "orders_table")

    def __init__(self, users=None, cards=None, stores=None, products=None, date_times=None, orders=None,
                 bounds: dict[str, DataFrame] | None = None,
                 loaders: dict[str, Callable[[], DataFrame]] | None = None,
                 bound_loaders: dict[str, Callable[[], DataFrame]] | None = None):
        given = dict(zip(self.NAMES, (users, cards, stores, products, date_times, orders)))
        self._tables = {k: v for k, v in given.items() if v is not None}
        self._loaders = dict(loaders or {})
        self._bounds = dict(bounds or {})
        self._bound_loaders = dict(bound_loaders or {})
        self._small: dict[str, bool] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._loaders[name]()
        return self._tables[name]

    users = property(lambda self: self.table("dim_users"))
    cards = property(lambda self: self.table("dim_card_details"))
    stores = property(lambda self: self.table("dim_store_details"))
    products = property(lambda self: self.table("dim_products"))
    date_times = property(lambda self: self.table("dim_date_times"))
    orders = property(lambda self: self.table("orders_table"))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.NAMES}

    def is_small(self, name: str) -> bool:
        """True when dimension ``name`` may be broadcast: it is broadcastable and its size is proven."""
        if name not in BROADCASTABLE:
            return False
        if name not in self._small:
            if name in self._bound_loaders and name not in self._bounds:
                self._bounds[name] = self._bound_loaders[name]()
            if name in self._bounds:
                bound = self._bounds[name]
                small = bound.select().count() <= broadcast_row_limit(bound.sparkSession)
            else:
                dim = self.table(name)
                small = has_at_most(dim, broadcast_row_limit(dim.sparkSession))
            self._small[name] = small
        return self._small[name]

    def dim(self, name: str, *columns: str) -> DataFrame:
        """Dimension ``name`` projected to ``columns`` for a join, marked for broadcast when proven small."""
        df = self.table(name)
        if columns:
            df = df.select(*columns)
        return F.broadcast(df) if self.is_small(name) else df


def star_from_feeds(spark: SparkSession, feeds_dir: str) -> Star:
    """Clean every raw feed of ``feeds_dir`` into its star table."""
    def load(feed: str, cleaner: Callable[[DataFrame], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: cleaner(read_feed(spark, feeds_dir, feed))

    return Star(
        loaders={
            "dim_users": load("legacy_users", cleaning.clean_users),
            "dim_card_details": load("card_details", cleaning.clean_cards),
            "dim_store_details": load("store_responses", cleaning.clean_stores),
            "dim_products": load("product_rows", cleaning.clean_products),
            "dim_date_times": load("date_details", cleaning.clean_sale_times),
            "orders_table": load("orders_table", cleaning.clean_orders),
        },
        bound_loaders={
            "dim_products": lambda: read_feed(spark, feeds_dir, "product_rows"),
            "dim_store_details": lambda: read_feed(spark, feeds_dir, "store_responses"),
        },
    )


def star_from_tables(spark: SparkSession, star_dir: str) -> Star:
    """A star already written by the full load (one Parquet folder per table)."""
    path = star_dir.rstrip("/")

    def read(name: str) -> Callable[[], DataFrame]:
        return lambda: spark.read.parquet(f"{path}/{name}")

    return Star(loaders={name: read(name) for name in Star.NAMES},
                bound_loaders={name: read(name) for name in BROADCASTABLE})
