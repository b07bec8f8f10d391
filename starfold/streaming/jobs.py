"""Streaming loads and running reports.

Every job takes the folder where raw feed files land and returns the started ``StreamingQuery``; the
``run_*`` helpers in ``starfold.jobs`` run a stream over what is available and read its result.
Dimensions joined to a stream are static tables read once per micro-batch; a proven-small dimension
is broadcast, so the stream's lines are joined without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starfold.functions import rules as R
from starfold.operators import cleaning
from starfold.plans.star import Star
from starfold.schemas import RAW_SCHEMAS, STAR_SCHEMAS
from starfold.sources.feeds import feed_path, is_folder
from starfold.streaming.tables import KeyedTable, append_once


def feed_stream(spark: SparkSession, folder: str, feed: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed ``feed`` as it lands, read with its fixed schema, oldest file first.

    By default that is ``<feed>.parquet`` of ``folder``, a single file or a folder of part files; with
    ``file_glob``, the files of ``folder`` with such names."""
    reader = spark.readStream.schema(RAW_SCHEMAS[feed]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob is None and is_folder(spark, feed_path(folder, feed)):
        return reader.parquet(feed_path(folder, feed))
    return reader.option("pathGlobFilter", file_glob or f"{feed}.parquet").parquet(folder)


def orders_to_fact(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean arriving order lines and append them to the fact table (exactly once per line)."""
    writer = (cleaning.clean_orders(lines).writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def sale_times_dedup(records: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean arriving sale-time records and append each distinct cleaned row once, however late it comes.

    The set of rows already emitted is streaming state (RocksDB-backed, in the checkpoint)."""
    writer = (cleaning.clean_sale_times(records).writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def timed_sales(lines: DataFrame, records: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every pair of an order line and a sale time of the same sale to ``table``, whichever comes first.

    A line may wait for its sale time for any time, and a second, different sale time pairs with lines long gone by, so
    all cleaned rows of both streams are kept, as files in ``arrived`` of the checkpoint folder. A batch is joined with
    the kept rows of its sales. That reads the kept rows once a batch, so few large batches cost less than many small
    ones. Repeated sale times count once."""
    spark, arrived = lines.sparkSession, f"{checkpoint.rstrip('/')}/arrived"
    rows = cleaning.clean_orders(lines).withColumn("is_line", F.lit(True)).unionByName(
        cleaning.clean_sale_time_records(records).withColumn("is_line", F.lit(False)), allowMissingColumns=True)

    def pair(batch: DataFrame, batch_id: int) -> None:
        # Read before this batch is written, so that a checkpoint without kept rows fails instead of losing pairs.
        earlier = spark.read.parquet(arrived).where(F.col("batch") < batch_id) if batch_id else None
        own = f"{arrived}/batch={batch_id}"
        batch.write.mode("overwrite").option("compression", "zstd").parquet(own)
        known = spark.read.schema(batch.schema).parquet(own).withColumn("batch", F.lit(batch_id))
        if earlier is not None:
            known = earlier.join(known.select("date_uuid").distinct(), "date_uuid", "left_semi").unionByName(known)
        times = (known.where("NOT is_line").groupBy(*STAR_SCHEMAS["dim_date_times"].names).agg(F.min("batch").alias("since"))
                 .select("date_uuid", R.sale_instant("year", "month", "day", "timestamp").alias("sold_at"), "time_period", "since"))
        sold = known.where("is_line").select(*STAR_SCHEMAS["orders_table"].names, "batch").join(times, "date_uuid")
        append_once(sold.where(F.greatest("batch", "since") == batch_id).select(
            "date_uuid", "sold_at", "time_period", "user_uuid", "card_number", "store_code", "product_code", "product_quantity"),
            table, batch_id)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(pair)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def store_upserts(responses: DataFrame, table: KeyedTable, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep each store id's latest successful response; older responses never replace newer ones."""
    latest = (responses.where(F.col("status") == 200).groupBy("store_id")
              .agg(F.max_by(F.struct("fetched_at", "body"), "fetched_at").alias("r"))
              .select("store_id", "r.fetched_at", "r.body"))
    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: table.merge(df, batch_id)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stores_from_upserts(held: DataFrame) -> DataFrame:
    """The store dimension from the held latest responses."""
    return cleaning.clean_store_records(cleaning.parse_store_bodies(held))


def _priced_lines(lines: DataFrame, star: Star) -> DataFrame:
    facts = cleaning.clean_orders(lines)
    prices = star.dim("dim_products", "product_code", "product_price")
    return facts.join(prices, "product_code").withColumn(
        "revenue", F.col("product_price") * F.col("product_quantity"))


def revenue_by_store_type(lines: DataFrame, star: Star, table: KeyedTable, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running lines and revenue per store type while order lines arrive; changed totals are merged
    into ``table`` after each batch."""
    typed = _priced_lines(lines, star).join(star.dim("dim_store_details", "store_code", "store_type"), "store_code")
    totals = typed.groupBy("store_type").agg(F.count(F.lit(1)).alias("order_lines"),
                                             F.sum("revenue").alias("revenue"))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: table.merge(df, batch_id)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _sale_times(star: Star) -> DataFrame:
    dt = star.date_times.withColumn("sale_at", R.sale_instant("year", "month", "day", "timestamp"))
    return dt.where(F.col("sale_at").isNotNull()).select("date_uuid", "sale_at")


def daily_sales(lines: DataFrame, star: Star, table: KeyedTable, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Lines and revenue per sale date while order lines arrive; a late line updates its date."""
    dated = _priced_lines(lines, star).join(_sale_times(star), "date_uuid")
    totals = dated.groupBy(F.to_date("sale_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("revenue").alias("revenue"))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: table.merge(df, batch_id)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_sales_watermarked(lines: DataFrame, star: Star, table: str, checkpoint: str, lateness: str = "6 hours",
                             available_now: bool = True) -> StreamingQuery:
    """Sales per event-time hour. A line whose sale time is more than ``lateness`` behind the latest sale
    time seen is dropped, and an hour is written once the watermark passes its end."""
    timed = (cleaning.clean_orders(lines).join(_sale_times(star), "date_uuid")
             .withColumn("event_time", R.instant_from_epoch(R.epoch_seconds("sale_at"))))
    hourly = (timed.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("sales"))
              .select(R.wall_clock_from_epoch(F.unix_seconds("w.start")).alias("hour_start"),
                      R.wall_clock_from_epoch(F.unix_seconds("w.end")).alias("hour_end"), "sales"))
    writer = (hourly.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
