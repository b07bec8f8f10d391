"""Shards of near-equal bytes from groups that must stay whole, by Karmarkar-Karp differencing.

Differencing keeps a heap of partial partitions, each a tuple of shard totals. It takes the two with
the largest spread, adds them in opposite order (the fullest shard of one meets the emptiest of the
other) and puts the result back, until one partition is left.

Rows never pass through the heap. Spark sums bytes per group, and groups are then bundled: a group of
at least ``1 / (shards * bundles)`` of all bytes is a bundle of its own (there can be no more than
``shards * bundles`` of those), every other group joins the bundle its hash names. So the heap sees at
most ``2 * shards * bundles`` totals, however large the corpus, and rows find their shard through two
broadcast tables of that size. No row is shuffled to be assigned, so a group with a third of all rows
costs nothing extra.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.llm.columns import spare
from starfold.session import checkpoint_dir


def text_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a text plus one for its separator; 1 for NULL."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def difference(totals: list[int], shards: int) -> list[int]:
    """The shard of every item, by Karmarkar-Karp differencing of the items' ``totals``."""
    if not totals:
        return []
    heap = [(-t, i, (t,) + (0,) * (shards - 1)) for i, t in enumerate(totals)]
    heapq.heapify(heap)
    merged = []  # (left node, right node, new label of each of the left's labels, the same of the right's)
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        sums = [x + y for x, y in zip(left, reversed(right))]
        order = sorted(range(shards), key=sums.__getitem__, reverse=True)
        place = [0] * shards
        for new, old in enumerate(order):
            place[old] = new
        node = len(totals) + len(merged)
        merged.append((a, b, place, place[::-1]))
        sums = tuple(sums[i] for i in order)
        heapq.heappush(heap, (sums[-1] - sums[0], node, sums))
    final = {heap[0][1]: list(range(shards))}
    for node in range(len(totals) + len(merged) - 1, len(totals) - 1, -1):
        a, b, left, right = merged[node - len(totals)]
        label = final.pop(node)
        final[a] = [label[i] for i in left]
        final[b] = [label[i] for i in right]
    return [final[i][0] for i in range(len(totals))]


def assign_shards(docs: DataFrame, shards: int = 16, text: str = "text", bundles: int = 512,
                  out: str = "shard") -> DataFrame:
    """``docs`` with ``out``, the shard (from 0) of each row; shards hold near-equal bytes of ``text``.

    Rows of equal text, NULL included, share a shard. A text that alone exceeds a shard's part makes
    its shard larger, since groups are never split. A column already named ``out`` is replaced."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.drop(out)
    group, bundle, own, shared = spare(docs, "group_key", "bundle_key", "own_shard", "shared_shard")
    groups = (docs.select(F.xxhash64(text).alias("k"), text_bytes(text).alias("b"))
              .groupBy("k").agg(F.sum("b").alias("b")).checkpoint())
    total = groups.agg(F.sum("b")).first()[0] or 0
    parts = shards * bundles
    large = F.col("b") * parts >= total
    rows = (groups.groupBy(large.alias("own"), F.when(large, F.col("k")).otherwise(F.pmod("k", F.lit(parts))).alias("k"))
            .agg(F.sum("b").alias("b")).collect())  # at most 2 * parts rows
    rows.sort(key=lambda r: (-r["b"], r["own"], r["k"]))
    placed = list(zip(rows, difference([r["b"] for r in rows], shards)))
    table = lambda own_, key, name: F.broadcast(spark.createDataFrame(
        [(r["k"], s) for r, s in placed if r["own"] == own_], f"`{key}` long, `{name}` int"))
    return (docs.withColumn(group, F.xxhash64(text)).withColumn(bundle, F.pmod(F.col(group), F.lit(parts)))
            .join(table(True, group, own), group, "left").join(table(False, bundle, shared), bundle, "left")
            .select(*docs.columns, F.coalesce(own, shared).alias(out)))


def number_slots(sharded: DataFrame, shard: str = "shard", key: str = "doc_id", slices: int | None = None,
                 out: str = "slot") -> DataFrame:
    """Add ``out``, each row's place in its shard, without gaps from 0.

    A shard is numbered in slices by a hash of ``key``, each in its own task, on top of the counts of
    the slices before it. ``slices`` defaults to the session's shuffle partitions."""
    n = slices or int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = sharded.drop(out)
    part, before = spare(sharded, "slice", "rows_before")
    rows = sharded.withColumn(part, F.pmod(F.xxhash64(key), F.lit(n)))
    counts = rows.groupBy(shard, part).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard, part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    place = F.row_number().over(Window.partitionBy(shard, part).orderBy(key))
    return (rows.withColumn(out, place).join(offsets, [shard, part])
            .select(*sharded.columns, (F.col(before) + F.col(out) - 1).alias(out)))
