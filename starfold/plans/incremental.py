"""A star that takes deliveries of the raw feeds as they come, instead of being loaded anew.

    <table>/load=<load>/      what one delivery added to a star table
    ledger/                   one row per applied delivery: delivery, load, position

A delivery writes its parts first and enters the ledger last. Readers take only loads in the ledger, so one that stops
part-way leaves nothing behind that counts, and it can be applied again. No delivery is read twice:

* Order lines are appended, repeats included.
* A dimension is a set of rows, so a delivery appends those that the table does not have yet. The table streams past
  the delivery's rows, which are broadcast if few enough; only a large delivery makes it shuffle.
* Stores keep each id's latest successful response, one row an id, and are cleaned from those again.

One writer at a time may apply deliveries.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.operators import cleaning
from starfold.operators.joins import has_at_most
from starfold.plans.pipeline import CLEANERS
from starfold.plans.star import Star
from starfold.schemas import PRIMARY_KEYS, RAW_SCHEMAS, STAR_SCHEMAS, STAR_SOURCES
from starfold.session import broadcast_row_limit, checkpoint_dir

LEDGER = "delivery string, load string, position bigint"
RESPONSES = "latest_responses"
SCHEMAS = STAR_SCHEMAS | {RESPONSES: T.StructType([f for f in RAW_SCHEMAS["store_responses"] if f.name != "status"])}
REPLACED = (RESPONSES, "dim_store_details")  # each load has the whole table


class IncrementalStar:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        checkpoint_dir(spark)

    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER).parquet(f"{self.root}/ledger")
        except AnalysisException:  # no delivery yet
            return self.spark.createDataFrame([], LEDGER)

    def table(self, name: str) -> DataFrame:
        """A star table as of the last delivery."""
        loads = self.ledger().orderBy("position").select("load").toPandas()["load"].tolist()  # one name per delivery
        loads = loads[-1:] if name in REPLACED else loads
        if not loads:
            return self.spark.createDataFrame([], SCHEMAS[name])
        parts = self.spark.read.schema(T.StructType([*SCHEMAS[name], T.StructField("load", T.StringType())]))
        return parts.parquet(f"{self.root}/{name}").where(F.col("load").isin(loads)).drop("load")

    def star(self) -> Star:
        return Star(loaders={name: (lambda name=name: self.table(name)) for name in Star.NAMES})

    def apply(self, delivery: str, feeds: dict[str, DataFrame]) -> bool:
        """Add the rows of ``feeds``, raw feeds by name, as ``delivery``. False if it was applied before; then
        nothing changes. Feeds that are not given bring no rows."""
        ledger = self.ledger()
        if not ledger.where(F.col("delivery") == delivery).isEmpty():
            return False
        load = f"l{uuid.uuid4().hex}"
        raw = {name: feeds.get(name, self.spark.createDataFrame([], schema)) for name, schema in RAW_SCHEMAS.items()}

        def put(name: str, rows: DataFrame) -> None:
            rows.write.parquet(f"{self.root}/{name}/load={load}")

        put("orders_table", cleaning.clean_orders(raw["orders_table"]))
        for name in PRIMARY_KEYS:
            if name not in REPLACED:
                put(name, self._new_rows(name, CLEANERS[name](raw[STAR_SOURCES[name]])))
        answered = raw["store_responses"].where(F.col("status") == 200).select("store_id", "fetched_at", "body")
        latest = (self.table(RESPONSES).unionByName(answered)
                  .groupBy("store_id").agg(F.max_by(F.struct("fetched_at", "body"), "fetched_at").alias("r"))
                  .select("store_id", "r.fetched_at", "r.body"))
        put(RESPONSES, latest)
        latest = self.spark.read.schema(SCHEMAS[RESPONSES]).parquet(f"{self.root}/{RESPONSES}/load={load}")
        put("dim_store_details", cleaning.clean_store_records(cleaning.parse_store_bodies(latest)))
        entry = [(delivery, load, (ledger.agg(F.max("position")).first()[0] or 0) + 1)]
        self.spark.createDataFrame(entry, LEDGER).write.mode("append").parquet(f"{self.root}/ledger")
        return True

    def _new_rows(self, name: str, rows: DataFrame) -> DataFrame:
        """Those of ``rows``, which must be distinct, that table ``name`` lacks; NULL equals NULL."""
        held = self.table(name)
        rows = rows.checkpoint()
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns])
        if has_at_most(rows, broadcast_row_limit(self.spark)):
            held = held.join(F.broadcast(rows.toDF(*[f"_{c}" for c in rows.columns])), same, "left_semi")
        return rows.join(held.toDF(*[f"_{c}" for c in held.columns]), same, "left_anti")

    def summary(self) -> DataFrame:
        """Rows and distinct keys of each star table."""
        keys = PRIMARY_KEYS | {"orders_table": "date_uuid"}
        return reduce(DataFrame.unionByName, [
            self.table(name).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(keys[name]).alias("keys"))
            .select(F.lit(name).alias("table_name"), "rows", "keys") for name in STAR_SOURCES])
