"""How the sources of each language differ in their words: which pairs lie far apart, and which words set one apart.

A term's share in a group is ``p = 1 + floor(SCALE * (count + 1) / (size + terms))``, and its divergence from a
share ``q`` is ``f = floor((p - q)^2 / q)``, both whole numbers, so that results don't depend on the order of sums.

*Terms of a group.* Many terms have the same count in their group and in their language, and f depends on nothing
else. So terms are counted by that cell, f is worked out once a cell, and cells are ranked by f while their numbers
of terms add up. Only terms of the cells that reach the top are looked at again, to put equal values in order.

*Pairs of sources.* A sum over all terms would visit every pair for every term, though most terms are in few
sources. With ``f(0, 0)`` as the start, each source adds what its own counts change against an absent term, cell
by cell, and only terms that two sources share add a correction. The sums are those over all terms, exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.llm.columns import LOWER
from starfold.operators.joins import small_side
from starfold.session import checkpoint_dir

SCALE = 1_000_000_000
# A-Z in lower case, every other ASCII character but a-z a blank; all beyond ASCII belongs to terms.
TERMS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in LOWER)
HELD = 3_000_000  # words that a task counts before it hands on what it has
EXACT = "decimal(38,0)"


def count_terms(docs: DataFrame, least_docs: int = 3, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """How often each source has the terms in at least ``least_docs`` documents of its language: ``lang``, ``source``,
    ``term``, ``n`` and ``total``, the same for the language. NULLs count as empty.

    A word that every document has makes one row per ``HELD`` words and source, so it loads no task."""
    checkpoint_dir(docs.sparkSession)

    def rows(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (l, s), (n, having) in found.items():
            terms = list(n)
            yield pa.record_batch([pa.array([l] * len(terms), pa.string()), pa.array([s] * len(terms), pa.string()), pa.array(terms, pa.binary()),
                                   pa.array(n.values(), pa.int64()), pa.array(map(having.__getitem__, terms), pa.int64())],
                                  names=["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, words = {}, 0
        for batch in batches:
            for l, s, t in zip(*(c.to_pylist() for c in batch.columns)):
                terms = t.translate(TERMS).split()
                n, having = found.setdefault((l, s), (Counter(), Counter()))
                n.update(terms)
                having.update(set(terms))
                words += len(terms)
                if words > HELD:  # no more terms than words are held
                    yield from rows(found)
                    found, words = {}, 0
        yield from rows(found)

    given = docs.select(*[F.coalesce(c, F.lit("")) for c in (lang, source)], F.coalesce(text, F.lit("")).cast("binary"))
    everywhere = Window.partitionBy("term", "lang")
    return (given.mapInArrow(count, "lang string, source string, term binary, n long, docs long").repartition("term", "lang")
            .withColumns({"total": F.sum("n").over(everywhere), "docs": F.sum("docs").over(everywhere)}).where(F.col("docs") >= least_docs)
            .groupBy("lang", "source", "term", "total").agg(F.sum("n").alias("n"))
            .withColumn("term", F.col("term").cast("string")).checkpoint())


def share(count: Column, size: Column, terms: Column) -> Column:
    """A term's share in a group of ``size`` occurrences of ``terms`` kept terms; NULL if there are none."""
    count, whole = count.cast("long"), F.nullif(size + terms, F.lit(0))
    fits = count < (1 << 63) // SCALE - 1
    return F.when(fits, F.call_function("div", (count + 1) * SCALE, whole)).otherwise(
        F.call_function("div", (count + 1).cast(EXACT) * SCALE, whole.cast(EXACT))) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def group_sizes(docs: DataFrame, terms: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source that occur: ``size`` and ``lang_size`` (occurrences of kept terms), ``terms``
    (kept terms of the language) and ``absent``, the share of a term that the group lacks."""
    groups = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source")).distinct()
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    once = terms.groupBy("lang", "term").agg(F.first("total").alias("total"))
    langs = once.groupBy("lang").agg(F.sum("total").alias("lang_size"), F.count(F.lit(1)).alias("terms"))
    return (groups.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
            .withColumn("absent", share(F.lit(0), F.col("size"), F.col("terms"))).checkpoint())


def telling_terms(terms: DataFrame, groups: DataFrame, top: int = 200) -> DataFrame:
    """The ``top`` terms of each group by how far their share exceeds the language's: ``lang``, ``source``, ``item``,
    ``value`` and ``rank``; equal values in UTF-8 order."""
    cells = (terms.groupBy("lang", "source", "n", "total").agg(F.count(F.lit(1)).alias("many"))
             .join(small_side(groups), ["lang", "source"])
             .withColumns({"p": share(F.col("n"), F.col("size"), F.col("terms")),
                           "q": share(F.col("total"), F.col("lang_size"), F.col("terms"))})
             .where(F.col("p") > F.col("q")).withColumn("value", divergence(F.col("p"), F.col("q"))))
    higher = Window.partitionBy("lang", "source").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("many").alias("many"))
              .withColumn("before", F.coalesce(F.sum("many").over(higher), F.lit(0))).where(F.col("before") < top))
    reached = (cells.join(values.select("lang", "source", "value", "before"), ["lang", "source", "value"])
               .select("lang", "source", "n", "total", "value", "before").checkpoint())
    place = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    return (terms.join(small_side(reached), ["lang", "source", "n", "total"])
            .withColumn("place", place).where(F.col("place") <= top)
            .select("lang", "source", F.col("term").alias("item"), "value", (F.col("before") + F.col("place")).cast("int").alias("rank"))
            .where(F.col("rank") <= top))


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Every source's divergence from each other source of its language, summed over all kept terms: ``lang``,
    ``source``, ``item`` (the other source), ``value`` and ``rank``, farthest first."""
    f = divergence
    small = small_side(groups)

    def both_ways(rows: DataFrame, a_from_b: Column, b_from_a: Column) -> DataFrame:
        """What ``rows`` add to the divergence of source a from b and of b from a, summed by pair."""
        sums = rows.groupBy("lang", "a", "b").agg(F.sum(a_from_b).alias("ab"), F.sum(b_from_a).alias("ba"))
        ways = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item"), F.col("ab").alias("value")),
                       F.struct(F.col("b").alias("source"), F.col("a").alias("item"), F.col("ba").alias("value")))
        return sums.select("lang", F.inline(ways))

    others = small.select("lang", F.col("source").alias("b"), F.col("absent").alias("b0"))
    a0, b0, p, r, many = (F.col(c) for c in ("a0", "b0", "p", "r", "many"))
    pairs = small.select("lang", F.col("source").alias("a"), F.col("absent").alias("a0"), "terms").join(others, "lang").where("a < b")
    start = both_ways(pairs, F.coalesce(f(a0, b0) * F.col("terms"), F.lit(0)), F.coalesce(f(b0, a0) * F.col("terms"), F.lit(0)))

    priced = terms.join(small, ["lang", "source"]).select(
        "lang", "term", F.col("source").alias("a"), share(F.col("n"), F.col("size"), F.col("terms")).alias("p"), F.col("absent").alias("a0"))
    cells = priced.groupBy("lang", "a", "p", "a0").agg(F.count(F.lit(1)).alias("many")).join(others, "lang").where("a <> b")
    own = both_ways(cells, (f(p, b0) - f(a0, b0)) * many, (f(b0, p) - f(b0, a0)) * many)

    having = priced.groupBy("lang", "term").agg(F.collect_list(F.struct("a", "p", "a0")).alias("x")).select("lang", "x", F.inline("x"))
    shared = having.select("lang", "a", "p", "a0", F.inline("x").alias("b", "r", "b0")).where("a < b")
    common = both_ways(shared, f(p, r) - f(p, b0) - f(a0, r) + f(a0, b0), f(r, p) - f(b0, p) - f(r, a0) + f(b0, a0))

    farthest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (start.unionByName(own).unionByName(common).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(farthest)))


def audit(docs: DataFrame, least_docs: int = 3, top: int = 200, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``source_distances`` and ``telling_terms`` of ``docs`` in one table, told apart by ``part``: ``pair`` or ``term``.

    NULL texts, languages and sources count as empty ones; repeated rows count as often as they occur. A language
    without kept terms has distances of 0. Other columns of ``docs`` play no part."""
    terms = count_terms(docs, least_docs, lang, source, text)
    groups = group_sizes(docs, terms, lang, source)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (source_distances(terms, groups).withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(telling_terms(terms, groups, top).withColumn("part", F.lit("term")).select(*columns)))
