"""Exact Jaccard join of documents on word shingles, by a token-group matrix.

Two documents link when their sets of shingles overlap by ``percent`` of their union. Documents with equal
sets are one class, so copies cost nothing. The join then goes from cheap and broad to exact and narrow:

1. *Lone shingles.* A shingle that no other class has can't be shared. Among a fixed share of all
   shingles (those with low hashes) Spark counts each class's lone ones; a class with more of them than a
   link may miss has no partner. In ordinary text this settles nearly every document.
2. *Groups.* Of the classes left, those with a smallest hash in common meet one of them, the hub with the
   fewest lone shingles. Verified links to hubs make groups of similar documents.
3. *Matrix.* Each class's shingles are ordered by rarity; partners must share one of the first few. For
   each of these the matrix holds the groups that have it, with the union of the members' shingles as
   bits and their range of sizes. A class looks up its own first shingles and bounds its overlap with
   each union. Only groups that could hold a partner are opened, and only pairs that the same bounds
   on single classes allow are compared, shingle by shingle.

A pair inside a group is linked already and never looked at again, and the smaller group asks the
larger, so a group of near copies with a third of all rows is opened only by classes outside it. No
link is lost: every bound is a necessary condition. Sets are compared through 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starfold.llm.columns import LOWER, small_batches, spare
from starfold.operators.components import components
from starfold.operators.joins import small_side, split_join
from starfold.session import checkpoint_dir

WORDS64 = 16  # the bits of a set are this many 64-bit numbers
HUBS = 3
BITS = [f"b{i}" for i in range(WORDS64)]
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; of the whole sequence if it is shorter."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ runs >> np.uint64(31)) * MIX + hashes[i:i + len(runs)]
    return np.unique((runs ^ runs >> np.uint64(29)) * MIX)


def set_key(found: np.ndarray) -> int:
    return xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def summaries(docs: DataFrame, key: str, text: str, width: int, share: float) -> DataFrame:
    """``doc``, ``n``, the ``class`` of its set and the shingles with the lowest hashes, about ``share`` of all."""

    @F.pandas_udf("n long, class long, low array<long>")
    def summary(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, width) for t in texts]
        end = np.uint64(int(share * 2.0**64))
        return pd.DataFrame({"n": [len(s) for s in sets], "class": [set_key(s) for s in sets],
                             "low": [s[:np.searchsorted(s, end)].view(np.int64) for s in sets]})

    with small_batches(docs.sparkSession):
        return (docs.select(F.col(key).alias("doc"), summary(F.col(text).cast("binary")).alias("s"))
                .select("doc", "s.*").checkpoint())


def open_classes(found: DataFrame, percent: int) -> DataFrame:
    """``class``, its smallest ``doc`` and ``n`` for classes that may have a partner."""
    alone = (found.select("class", F.explode("low").alias("t")).groupBy("t")
             .agg(F.min("class").alias("class"), F.max("class").alias("last")).where(F.col("class") == F.col("last"))
             .groupBy("class").agg(F.count(F.lit(1)).alias("alone")))
    classes = found.where(F.col("n") > 0).groupBy("class").agg(F.min("doc").alias("doc"), F.max("n").alias("n"))
    return (classes.join(alone, "class", "left").where(F.coalesce("alone", F.lit(0)) * 100 <= F.col("n") * (100 - percent))
            .select("class", "doc", "n").checkpoint())


def load_sets(docs: DataFrame, opened: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``id`` (the class), ``n``, all shingles ``t``, the smallest of each of ``HUBS`` rehashings, and the bits."""

    @F.pandas_udf("id long, n long, t array<long>, least array<long>, " + ", ".join(f"{b} long" for b in BITS))
    def load(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text_ in texts:
            s = shingles(text_, width)
            least = [int((((s ^ s >> np.uint64(32)) * (MIX + np.uint64(2 * i))) ^ np.uint64(i)).min().view(np.int64))
                     for i in range(HUBS)] if len(s) else []
            bits = np.zeros(64 * WORDS64, np.uint8)
            bits[(s >> np.uint64(7)) % np.uint64(len(bits))] = 1
            rows.append((set_key(s), len(s), s.view(np.int64), least, *np.packbits(bits).view(np.int64).tolist()))
        return pd.DataFrame(rows, columns=["id", "n", "t", "least", *BITS])

    wanted = small_side(opened.select("class", F.col("doc").alias("d")))
    with small_batches(docs.sparkSession):
        sets = (docs.join(wanted, F.col(key) == F.col("d")).select("class", load(F.col(text).cast("binary")).alias("s"))
                .where(F.col("class") == F.col("s.id")).select("s.*").checkpoint())
    # A class has several rows only where rows repeat a key and a text, which is rarely worth a shuffle.
    return sets if sets.count() == sets.select("id").distinct().count() else sets.dropDuplicates(["id"]).checkpoint()


def enough(shared: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles that share so many link."""
    return shared * (100 + percent) >= (n + m) * percent


def missing(a: str, b: str) -> Column:
    """The least number of shingles of ``a`` that ``b`` lacks, from their bits."""
    return sum((F.bit_count(F.col(f"{a}.{c}").bitwiseAND(F.bitwise_not(F.col(f"{b}.{c}")))) for c in BITS), F.lit(0))


def allowed(percent: int) -> Column:
    """Whether ``x`` and ``y`` can link by their sizes, shared shingles and bits."""
    n, m = F.col("x.n"), F.col("y.n")
    return (enough(F.least("x.shared", "y.shared"), n, m, percent) & enough(n - missing("x", "y"), n, m, percent)
            & enough(m - missing("y", "x"), n, m, percent))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``x``, ``y``) whose sets link."""
    side = lambda s: sets.select(F.col("id").alias(s), F.col("n").alias(f"{s}_n"), F.col("t").alias(f"{s}_t"))
    both = pairs.select("x", "y").distinct().join(side("x"), "x").join(side("y"), "y")
    shared = F.size(F.array_intersect("x_t", "y_t"))
    return both.where(enough(shared, F.col("x_n"), F.col("y_n"), percent)).select("x", "y")


def grouped(rows: DataFrame, links: DataFrame, node: str) -> DataFrame:
    """``rows`` with ``group``: the component that ``links`` (``x`` to ``y``) put ``node`` in, else ``node`` itself."""
    ends = links.select(F.col("x").alias("node"), F.col("y").alias("key")).unionByName(
        links.select(F.col("y").alias("node"), F.col("y").alias("key")))
    found = components(ends).select(F.col("node").alias("linked"), "component")
    return (rows.join(found, F.col(node) == F.col("linked"), "left")
            .withColumn("group", F.coalesce("component", node)).drop("linked", "component"))


def link_classes(sets: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``group`` of every class of ``sets``: classes joined by a chain of links share a group."""
    tokens = sets.select("id", F.explode("t").alias("t"))
    common = tokens.groupBy("t").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") > 1)
    ranked = tokens.join(common, "t").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "t"))).alias("r"))
    # The first shingles of a set by rarity, as many as it can miss and one more; lone ones come first.
    first = F.floor(F.col("n") * (100 - percent) / 100) + 1 - (F.col("n") - F.size("r"))
    cards = (sets.drop("t").join(ranked, "id").where(first > 0)
             .withColumn("first", F.slice("r", F.lit(1), first.cast("int"))["t"])
             .withColumn("shared", F.size("r").cast("long")).drop("r").checkpoint())

    met = cards.select("id", "n", "shared", *BITS, F.posexplode("least").alias("turn", "least"))
    hub = met.groupBy("turn", "least").agg(F.min_by(
        F.struct("id", "n", "shared", *BITS), F.struct((F.col("n") - F.col("shared")) / F.col("n"), "id")).alias("y"))
    near = met.alias("x").join(hub, ["turn", "least"]).where((F.col("x.id") != F.col("y.id")) & allowed(percent))
    links = verified(near.select(F.col("x.id").alias("x"), F.col("y.id").alias("y")), sets, percent).checkpoint()

    members = grouped(cards.drop("least"), links, "id")
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    members = members.join(sizes, "group").checkpoint()
    entries = members.withColumn("t", F.explode("first")).drop("first")
    across = (entries.groupBy("t").agg(F.min("group").alias("a"), F.max("group").alias("b"))
              .where(F.col("a") != F.col("b")).select("t"))
    entries = entries.join(across, "t", "left_semi")
    matrix = entries.groupBy("t", "group").agg(
        F.max("members").alias("members"), F.min("n").alias("n"), F.max("n").alias("most"),
        F.max("shared").alias("shared"), *[F.bit_or(b).alias(b) for b in BITS])
    n, m = F.col("x.n"), F.col("y.n")
    larger = F.struct("y.members", "y.group") > F.struct("x.members", "x.group")
    bound = n - missing("x", "y")
    asked = (entries.alias("x").join(matrix.alias("y"), "t")
             .where(larger & enough(F.least("x.shared", "y.shared", bound), n, m, percent)
                    & enough(F.least(F.col("y.most"), bound), n, F.greatest(m, F.least(F.col("y.most"), bound)), percent))
             .select(F.col("x.id").alias("id"), F.col("y.group").alias("asked")).distinct())
    query = members.drop("group", "members", "first").join(asked, "id")
    pairs = (query.alias("x").join(members.alias("y"), F.col("x.asked") == F.col("y.group")).where(allowed(percent))
             .select(F.col("x.id").alias("x"), F.col("y.id").alias("y")))
    group = lambda s: members.select(F.col("id").alias(s), F.col("group").alias(f"{s}_group"))
    more = (verified(pairs, sets, percent).join(group("x"), "x").join(group("y"), "y")
            .select(F.col("x_group").alias("x"), F.col("y_group").alias("y")).distinct().checkpoint())
    return grouped(members.select("id", F.col("group").alias("first_group")), more, "first_group").select("id", "group")


def similar_groups(docs: DataFrame, percent: int = 80, width: int = 5, key: str = "doc_id", text: str = "text",
                   share: float = 0.3) -> DataFrame:
    """One row (``key``, ``n_shingles``, ``component_id``) per row of ``docs``.

    ``component_id`` is the smallest key that links reach, the row's own included. A NULL or wordless text has
    no shingles and links with nothing. A row without key takes the component of its text, if any."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(key, text)
    found = summaries(docs, key, text, width, share)
    opened = open_classes(found, percent)
    linked = link_classes(load_sets(docs, opened, key, text, width), percent)
    named = linked.join(opened, F.col("id") == F.col("class"))
    smallest = named.groupBy("group").agg(F.min("doc").alias("component"))
    linked_classes = named.join(smallest, "group").select("class", "component")
    copies = (found.where(F.col("n") > 0).groupBy("class").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies"))
              .join(linked_classes, "class", "left").where((F.col("copies") > 1) | F.col("component").isNotNull())
              .select("class", F.coalesce("component", "first").alias("component")))
    return (split_join(found.drop("low"), copies, "class", "left")  # a text may have any number of copies
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component", "doc")).otherwise(F.col("doc")).alias("component_id")))


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of linked ones: the one with the smallest key. Rows repeated
    with key and text stay once; rows without key stay."""
    groups = similar_groups(docs, key=key, text=text, **options)
    gone, = spare(docs, "gone")
    later = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias(gone)).distinct()
    kept = docs.join(later, F.col(key) == F.col(gone), "left_anti")
    return kept.where(F.col(key).isNotNull()).dropDuplicates([key, text]).unionByName(kept.where(F.col(key).isNull()))
