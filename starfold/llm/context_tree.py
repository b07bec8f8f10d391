"""A language model over bytes by context-tree weighting.

Every byte is coded as eight binary decisions. For each decision and each context of the 0 to ``depth``
bytes before it, the model has the counts of zeros and ones and their Krichevsky-Trofimov estimate.
Going up from the longest contexts, a node's probability is half its own estimate's and half that of
its longer contexts together; the ratio of the two says how much weight the node's estimate gets for a
new decision against the estimates of longer contexts. A context that training never met takes the
estimate of its longest known ending. The sum of the logarithms over a text is its code length.

Spark counts the byte sequences of all training texts, and all of them stay in a table. Contexts that share
their last two bytes form a branch, which one task can weigh; only the nodes above the branches, of which
bytes allow no more than some 65,000, are gathered. The code lengths of the most frequent sequences go to every
task, which settles nearly all of a text where it lies; the rest is looked up in the branches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm.columns import LOWER, small_batches, spare
from starfold.session import checkpoint_dir


def byte_runs(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of ``texts`` and the zero byte that ends each: the byte with the ``depth`` bytes before
    it, packed into one number, the byte itself lowest; and each text's number of such runs. A text
    starts after zero bytes."""
    lead = bytes(depth)
    data = np.frombuffer(b"".join(p for t in texts for p in (lead, t, b"\0")), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    runs = np.zeros(len(data), np.uint64)
    for back in range(depth, -1, -1):
        runs[depth:] = runs[depth:] << np.uint64(8) | data[depth - back:len(data) - back]
    inside = np.ones(len(data), bool)
    starts = np.cumsum(sizes + depth) - sizes - depth
    for i in range(depth):
        inside[starts + i] = False
    return runs[inside], sizes


def chunks(texts: pd.Series, most: int) -> Iterator[list[bytes]]:
    """Texts, A-Z in lower case, in groups that end where they reach ``most`` bytes."""
    group, size = [], 0
    for text in texts:
        group.append((text or b"").translate(LOWER))
        size += len(group[-1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def log_gamma(x: np.ndarray) -> np.ndarray:
    values, where = np.unique(x, return_inverse=True)
    return np.array([lgamma(v) for v in values.tolist()])[where]


def bit_nodes(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The decisions met in sorted ``runs``: their ids (the context, then a one and the bits already
    known of the byte, in place of the byte), with how often the next bit was zero and one."""
    context, byte = runs & ~np.uint64(255), runs & np.uint64(255)
    ids, zeros, ones = [], [], []
    for known in range(8):
        node = context | np.uint64(1 << known) | byte >> np.uint64(8 - known)
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        one = np.add.reduceat(counts * (byte >> np.uint64(7 - known) & np.uint64(1)).astype(np.int64), first)
        ids.append(node[first])
        ones.append(one)
        zeros.append(np.add.reduceat(counts, first) - one)
    ids, zeros, ones = map(np.concatenate, (ids, zeros, ones))
    order = np.argsort(ids)
    return ids[order], zeros[order], ones[order]


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of sequences with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - 2 * lgamma(0.5)


def parents(ids: np.ndarray, depth: int, above: np.ndarray) -> np.ndarray:
    """Where in ``above`` the nodes of ``depth`` have their parents, whose contexts lack the oldest byte."""
    return np.searchsorted(above, ids & np.uint64((1 << 8 * depth) - 1))


@dataclass(frozen=True)
class Nodes:
    """Per depth: the sorted ids of the nodes and the probability of a one for decisions that end there."""

    ids: list[np.ndarray]
    ones: list[np.ndarray]

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """Code length in bits of the last byte of each of ``runs``, given the bytes before it."""
        byte = runs & np.uint64(255)
        total = np.zeros(len(runs))
        for known in range(8):
            node = runs & ~np.uint64(255) | np.uint64(1 << known) | byte >> np.uint64(8 - known)
            one, open_ = np.full(len(runs), 0.5), np.arange(len(runs))
            for depth in range(len(self.ids) - 1, -1, -1):
                wanted = node[open_] & np.uint64((1 << 8 * (depth + 1)) - 1)
                at = np.minimum(np.searchsorted(self.ids[depth], wanted), len(self.ids[depth]) - 1)
                found = self.ids[depth][at] == wanted if len(self.ids[depth]) else np.zeros(len(at), bool)
                one[open_[found]] = self.ones[depth][at[found]]
                open_ = open_[~found]
            total -= np.log2(np.where(byte >> np.uint64(7 - known) & np.uint64(1), one, 1 - one))
        return total


@dataclass(frozen=True)
class Lengths:
    """Code lengths in bits of some runs, which are sorted."""

    runs: np.ndarray
    bits: np.ndarray

    @cached_property
    def cache(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash slots for runs already seen by this task: the run and its code length."""
        return np.full(1 << 21, ~np.uint64(0)), np.zeros(1 << 21)

    def find(self, runs: np.ndarray) -> np.ndarray:
        """The code length of each of ``runs``, NaN where it is not among these."""
        keys, lengths = self.cache
        slot = runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(43)
        known = keys[slot] == runs
        value = lengths[slot]
        if not known.all():
            new, where = np.unique(runs[~known], return_inverse=True)
            bits = np.full(len(new), np.nan)
            if len(self.runs):
                place = np.minimum(np.searchsorted(self.runs, new), len(self.runs) - 1)
                bits = np.where(self.runs[place] == new, self.bits[place], np.nan)
            value[~known] = bits[where]
            at = new * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(43)
            free = keys[at] == ~np.uint64(0)
            keys[at[free]] = new[free]
            stays = keys[at] == new  # of several new runs for one slot
            lengths[at[stays]] = bits[stays]
        return value


def levels(runs: np.ndarray, counts: np.ndarray, depths: range) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The decisions of each of ``depths`` in ``runs`` with their ``counts``."""
    out = []
    for d in depths:
        short, where = np.unique(runs & np.uint64((1 << 8 * (d + 1)) - 1), return_inverse=True)
        out.append(bit_nodes(short, np.bincount(where, counts, len(short)).astype(np.int64)))
    return out


def rise(nodes: list[tuple], first: int, longer: np.ndarray | None = None) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Log probability and weight of the nodes of each depth from ``first``, longest contexts first weighed.
    ``longer``: the log probability of what lies below the last depth; None if nothing does."""
    total, weight = [], []
    for d in range(len(nodes) - 1, -1, -1):
        ids, zeros, ones = nodes[d]
        own = estimate(zeros, ones)
        both = own if longer is None else np.logaddexp(own, longer) - np.log(2)
        total.insert(0, both)
        weight.insert(0, np.ones(len(ids)) if longer is None else np.exp(own - np.log(2) - both))
        if d:
            longer = np.bincount(parents(ids, first + d, nodes[d - 1][0]), both, len(nodes[d - 1][0]))
    return total, weight


def sink(nodes: list[tuple], weight: list[np.ndarray], first: int, above: tuple | None = None) -> tuple[Nodes, tuple]:
    """The nodes with their probabilities of a one, and for the last depth what ``above`` is for the first: the
    ids, the probability already settled and the weight left for longer contexts."""
    out = []
    for d, (ids, zeros, ones) in enumerate(nodes):
        here = (ones + 0.5) / (zeros + ones + 1.0)
        up = parents(ids, first + d, above[0]) if above else None
        settled, left = (above[1][up], above[2][up]) if above else (np.zeros(len(ids)), np.ones(len(ids)))
        out.append(np.minimum(settled + left * here, 1 - 2.0**-53))  # never certain, however often seen
        above = ids, settled + left * weight[d] * here, left * (1 - weight[d])
    return Nodes([n[0] for n in nodes], out), above


def branch(parts: int) -> Column:
    """The part that a run's branch, its context's last two bytes, belongs to."""
    return F.pmod(F.xxhash64(F.shiftright("run", 8).bitwiseAND(F.lit(0xFFFF))), F.lit(parts))


@dataclass(frozen=True)
class ContextTree:
    """``runs``: every distinct byte run of the training texts with its count ``n``; ``top``: the nodes of
    contexts of up to one byte; ``above``: what ``sink`` passes on from them."""

    runs: DataFrame
    depth: int
    parts: int
    top: Nodes
    above: tuple

    def lengths(self, asked: DataFrame) -> DataFrame:
        """``run`` and ``bits``, the code length of its last byte, for the distinct ``run`` of ``asked``."""
        depth, top, above = self.depth, self.top, self.above

        def find(rows: pd.DataFrame) -> pd.DataFrame:
            runs, n = rows["run"].to_numpy().view(np.uint64), rows["n"].to_numpy()
            wanted = runs[n == 0]
            if not len(wanted):
                return pd.DataFrame({"run": np.zeros(0, np.int64), "bits": np.zeros(0)})
            nodes = levels(runs[n > 0], n[n > 0], range(2, depth + 1)) if (n > 0).any() else []
            below = sink(nodes, rise(nodes, 2)[1], 2, above)[0] if nodes else Nodes([], [])
            bits = Nodes(top.ids + below.ids, top.ones + below.ones).bits(wanted)
            return pd.DataFrame({"run": wanted.view(np.int64), "bits": bits})

        both = self.runs.select("run", "n").unionByName(asked.select("run", F.lit(0).cast("long").alias("n")))
        return both.groupBy(branch(self.parts)).applyInPandas(find, "run long, bits double")

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """Code length in bits of the last byte of each of ``runs``, given the bytes before it."""
        asked = self.runs.sparkSession.createDataFrame(pd.DataFrame({"run": np.unique(runs).view(np.int64)}))
        found = self.lengths(asked).toPandas().set_index("run")["bits"]
        return found.loc[runs.view(np.int64)].to_numpy()


def least_count(counts: DataFrame, limit: int, count: str = "n", rows: str | None = None) -> int:
    """The lowest value of ``count`` down to which the rows of ``counts``, or the sum of their ``rows``, stay
    within ``limit``. Only the number of rows for each value is gathered."""
    weight = F.sum(rows) if rows else F.count(F.lit(1))
    sizes = counts.groupBy(F.col(count).alias("n")).agg(weight.alias("rows")).toArrow()
    values, rows_ = sizes["n"].to_numpy(), sizes["rows"].to_numpy()
    order = np.argsort(-values)
    fits = int(np.searchsorted(np.cumsum(rows_[order]), limit, side="right"))
    return int(values[order[fits - 1]]) if fits else int(values.max(initial=0)) + 1


def learn(texts: DataFrame, text: str = "text", depth: int = 5) -> ContextTree:
    """The tree of all texts, with contexts of up to ``depth`` bytes, 2 to 7; NULL counts as an empty text."""
    checkpoint_dir(texts.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in chunks(batch.iloc[:, 0], 1 << 22):
                runs, n = np.unique(byte_runs(group, depth)[0], return_counts=True)
                yield pd.DataFrame({"run": runs.view(np.int64), "n": n})

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = levels(rows["run"].to_numpy().view(np.uint64), rows["n"].to_numpy(), range(2, depth + 1))
        up, where = np.unique(nodes[0][0] & np.uint64(0xFFFF), return_inverse=True)
        return pd.DataFrame({"id": up.view(np.int64), "total": np.bincount(where, rise(nodes, 2)[0][0], len(up))})

    runs = (texts.select(F.col(text).cast("binary")).mapInPandas(count, "run long, n long")
            .groupBy("run").agg(F.sum("n").alias("n")).checkpoint())
    parts = 1 + runs.count() // 50_000
    short = runs.groupBy(F.col("run").bitwiseAND(F.lit(0xFFFF)).alias("run")).agg(F.sum("n").alias("n")).toPandas()
    if short.empty:
        return ContextTree(runs, depth, parts, Nodes([], []), (np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)))
    nodes = levels(short["run"].to_numpy().view(np.uint64), short["n"].to_numpy(), range(2))
    below = (runs.groupBy(branch(parts)).applyInPandas(weigh, "id long, total double")
             .groupBy("id").agg(F.sum("total").alias("total")).toPandas().sort_values("id"))
    top, above = sink(nodes, rise(nodes, 0, below["total"].to_numpy())[1], 0)
    return ContextTree(runs, depth, parts, top, above)


def settle(docs: DataFrame, tree: ContextTree, text: str = "text", out: str = "code", common: int = 400_000) -> DataFrame:
    """``docs`` with ``out``: the ``bits`` of each text's runs that are among the ``common`` most frequent ones, and
    the others (``rare``), for ``complete``."""
    top = tree.lengths(tree.runs.where(F.col("n") >= least_count(tree.runs, common))).toPandas().sort_values("run")
    order = np.argsort(top["run"].to_numpy().view(np.uint64))
    known, depth = Lengths(top["run"].to_numpy().view(np.uint64)[order], top["bits"].to_numpy()[order]), tree.depth

    @F.pandas_udf("bits double, rare array<long>")
    def look_up(texts: pd.Series) -> pd.DataFrame:
        bits, rare = [], []
        for group in chunks(texts, 1 << 20):
            runs, sizes = byte_runs(group, depth)
            value = known.find(runs)
            open_, starts = np.isnan(value), np.cumsum(sizes) - sizes
            bits.extend(np.add.reduceat(np.where(open_, 0, value), starts).tolist())
            rare.extend(np.split(runs[open_].view(np.int64), np.cumsum(np.add.reduceat(open_.astype(np.int64), starts))[:-1]))
        return pd.DataFrame({"bits": bits, "rare": rare})

    return docs.withColumn(out, look_up(F.col(text).cast("binary")))


def complete(docs: DataFrame, tree: ContextTree, code: str = "code", out: str = "code_length") -> DataFrame:
    """``docs`` with ``out``, the bits of each whole text, in place of what ``settle`` left in ``code``."""
    row = spare(docs, "row_number")[0]
    # Written once, so that a task that runs again can't number rows anew.
    with small_batches(docs.sparkSession):
        first = docs.withColumn(row, F.monotonically_increasing_id()).checkpoint()
    rare = first.select(F.col(row).alias("r"), F.explode(f"{code}.rare").alias("run"))
    rest = rare.join(tree.lengths(rare.select("run").distinct()), "run").groupBy("r").agg(F.sum("bits").alias("s"))
    return (first.join(rest, F.col(row) == F.col("r"), "left")
            .select(*[F.col(c) for c in docs.columns if c not in (code, out)],
                    (F.col(code)["bits"] + F.coalesce("s", F.lit(0.0))).alias(out)))


def score(docs: DataFrame, tree: ContextTree, text: str = "text", out: str = "code_length", common: int = 400_000) -> DataFrame:
    """``docs`` with ``out``, the bits that the tree needs for each whole text and its end. NULL counts as an
    empty text; A-Z count as lower case."""
    code = spare(docs, "code")[0]
    return complete(settle(docs, tree, text, code, common), tree, code, out)
