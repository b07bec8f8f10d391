"""Lines that many documents share, such as menus and footers, kept in one document only.

Every line long enough is a row of hashes, never of text. Rows are dealt out by ranges of the hash and sorted
by hash, document and position, so that one pass over a range sees each line's documents together, the latest
first: that document keeps the line, and the others lose it once enough of them have it. What comes back is
one row per document that loses lines, a bitmap of the lines it keeps.

A line may be in a third of all documents. Lines that would fill more than a range are noticed on a sixteenth of
the documents, then counted over all documents by partial sums and handed to every task, and their rows are
spread over all ranges. There can be no more of them than ranges. Either way gives the same result, so what the
sample misses makes a range longer and no more.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.llm.columns import spare, uniform
from starfold.session import checkpoint_dir

BLANKS = " \t\n\x0b\x0c\r"
LINE = ["line_a", "line_b"]  # 128 bits of a line's key


def split_lines(text: Column | str) -> Column:
    """The lines of a text; one empty line for NULL."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines the same: no blanks at either end, A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def hashed_lines(docs: DataFrame, key: str, text: str, least_length: int) -> DataFrame:
    """Rows ``doc``, ``body`` (a hash that tells apart texts of one key), ``at`` and ``LINE`` for each long line."""
    lines = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("body"), F.posexplode(split_lines(text)).alias("at", "line"))
    keyed = lines.select("doc", "body", "at", line_key(F.col("line")).alias("line")).where(F.char_length("line") >= least_length)
    return keyed.select("doc", "body", "at", F.xxhash64("line").alias(LINE[0]), F.xxhash64(F.lit(1), "line").alias(LINE[1]))


def widespread_lines(docs: DataFrame, key: str, text: str, least_length: int, ranges: int) -> DataFrame:
    """Lines with more rows than a range should hold, at most ``ranges`` of them: ``LINE``, ``docs`` and ``last``,
    the number of documents that have the line and the latest of them."""
    counts = (hashed_lines(docs.where(uniform(key, text) < 1 / 16), key, text, least_length)
              .groupBy(*LINE).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n").alias("total"))
    often = (counts.join(F.broadcast(total), F.col("n") * ranges > F.greatest(F.col("total"), F.lit(16 * ranges)))
             .select(*LINE).checkpoint())
    return (hashed_lines(docs, key, text, least_length).join(F.broadcast(often), LINE)
            .groupBy(*LINE).agg(F.count_distinct(F.struct("doc")).alias("docs"), F.max("doc").alias("last")).checkpoint())


def keep_bitmaps(docs: DataFrame, least_docs: int = 3, least_length: int = 20, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Which lines documents keep once lines in at least ``least_docs`` of them stay in the latest one only.

    Lines are compared by ``line_key``; those under ``least_length`` characters stay everywhere. The latest document
    is the one with the largest ``key`` and keeps all of its lines. Returns ``doc``, ``body`` and ``kept`` for
    documents that lose lines: the 64-bit words of a bitmap, as an array of (``word``, ``bits``), without the
    words whose lines all stay.

    Rows of equal key are one document, even if their texts differ, and so are those without a key, which come
    before all others. NULL and empty texts have one empty line."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = widespread_lines(docs, key, text, least_length, ranges)
    rows = hashed_lines(docs, key, text, least_length).join(F.broadcast(known), LINE, "left")
    share = F.shiftrightunsigned(F.when(F.col("docs").isNull(), F.col(LINE[0])).otherwise(F.xxhash64("doc")), 11)
    dealt = rows.withColumn("range", F.floor(share / F.lit(float(1 << 53)) * ranges).cast("int")).repartitionById(ranges, "range")

    line = Window.partitionBy("range", *LINE)
    latest_first = line.orderBy(F.col("doc").desc_nulls_last(), "at")
    same_doc = F.lag(F.struct("doc")).over(latest_first).eqNullSafe(F.struct("doc"))
    seen = (dealt.withColumns({"new": (~same_doc).cast("int"), "first": F.first("doc").over(latest_first)})
            .withColumn("found", F.sum("new").over(line)))
    often = F.coalesce("docs", "found") >= least_docs
    latest = F.when(F.col("docs").isNull(), F.col("first")).otherwise(F.col("last"))
    lost = seen.where(often & ~F.col("doc").eqNullSafe(latest)).select("doc", "body", "at")

    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % 64)
    return (lost.repartition("doc", "body")
            .groupBy("doc", "body", F.shiftright("at", 6).alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
            .groupBy("doc", "body").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("kept")))


def lost_lines(kept: Column | str) -> Column:
    """How many lines a bitmap drops; 0 for NULL."""
    return F.coalesce(F.aggregate(kept, F.lit(0), lambda n, w: n + 64 - F.bit_count(w["bits"])), F.lit(0))


def kept_text(text: Column | str, kept: Column | str) -> Column:
    """A text's kept lines; all of it where the bitmap is NULL."""
    bits = F.sequence(F.lit(0), F.lit(63))
    lost = F.flatten(F.transform(kept, lambda w: F.transform(
        F.filter(bits, lambda i: F.call_function("getbit", w["bits"], i) == 0), lambda i: w["word"] * 64 + i)))
    # Arrays of one, so that lines are split once and not again for each of them.
    lines = F.transform(F.array(split_lines(text)), lambda all_: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), lost), lambda i: F.get(all_, i)))
    return F.when(F.isnull(kept), F.coalesce(text, F.lit(""))).otherwise(F.array_join(lines[0], "\n"))


def drop_repeated_lines(docs: DataFrame, least_docs: int = 3, least_length: int = 20, key: str = "doc_id",
                        text: str = "text", bitmap: str = "kept") -> DataFrame:
    """``docs`` without the lines that ``keep_bitmaps`` drops, and with each document's bitmap, NULL where all lines
    stay. A column already named like ``bitmap`` is replaced. NULL texts become empty."""
    docs = docs.drop(bitmap)
    doc, body = spare(docs.withColumn(bitmap, F.lit(0)), "kept_doc", "kept_body")
    maps = keep_bitmaps(docs, least_docs, least_length, key, text).toDF(doc, body, bitmap)
    # Only bitmaps are held in memory; texts stream past them unsorted.
    return (docs.join(maps.hint("shuffle_hash"), F.col(key).eqNullSafe(F.col(doc)) & (F.xxhash64(text) == F.col(body)), "left")
            .drop(doc, body).withColumn(text, kept_text(text, bitmap)))
