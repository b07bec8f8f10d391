"""Find benchmark passages in documents: a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words, each a set of word pairs (two-word
shingles) at known places. A document contains a window only if it contains all of its pairs, so for
containment the necessary prefix of a window, with its pairs ordered by rarity, is the single rarest
one. Spark counts in how many documents each pair of the benchmark occurs; the windows are then
indexed by their rarest pair. Where a document has that pair, its place fixes where the window would
start (positional bound) and end (length bound), and the words there are compared exactly.

Documents are matched where they lie, in one pass, and never shuffled, so passages shared by a third of
all documents meet no hot key. The benchmark is taken in blocks of a bounded number of words, each
sent to the tasks in turn, so it may be of any size too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm.columns import ALNUM, spare

Words = tuple[bytes, ...]
MATCH = "n_words long, spans array<int>, items array<string>"


def windows_of(words: list[bytes], length: int) -> set[Words]:
    """All runs of ``length`` words; the whole sequence if it is shorter, none if it is empty."""
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def pairs_of(words: list[bytes] | Words) -> list[tuple]:
    """The word pairs in order; a single word stands alone."""
    return list(zip(words, words[1:])) if len(words) > 1 else [tuple(words)] * len(words)


def blocks(benchmark: DataFrame, item: str, text: str, length: int, block_words: int) -> Iterator[dict[Words, set]]:
    """The benchmark's windows with the items they come from, in blocks of about ``block_words`` words."""
    found: dict[Words, set] = defaultdict(set)
    read = 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        words = bytes(row[1] or b"").translate(ALNUM).split()
        for window in windows_of(words, length):
            found[window].add(row[0])
        read += len(words)
        if read >= block_words:
            yield dict(found)
            found, read = defaultdict(set), 0
    if found:
        yield dict(found)


def pair_counts(texts: DataFrame, windows: dict[Words, set]) -> dict[tuple, int]:
    """In how many documents of ``texts`` (one binary column) each pair of ``windows`` occurs."""
    pairs = sorted({p for w in windows for p in pairs_of(w)})
    number = {p: i for i, p in enumerate(pairs)}
    alone = any(len(p) == 1 for p in pairs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.iloc[:, 0]:
                words = (text or b"").translate(ALNUM).split()
                seen.update(number.keys() & set(zip(words, words[1:])))
                if alone:
                    seen.update(number.keys() & {(w,) for w in words})
        yield pd.DataFrame({"i": [number[p] for p in seen], "n": list(seen.values())}, dtype="int64")

    rows = texts.mapInPandas(count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect()
    return {pairs[r["i"]]: r["n"] for r in rows}  # one row per pair of the block at most


def matcher(windows: dict[Words, set], counts: dict[tuple, int]):
    """A UDF that adds a block's matches in a text to the matches of earlier blocks."""
    index: dict[tuple, set[tuple[int, int]]] = defaultdict(set)
    for window in windows:
        pairs = pairs_of(window)
        at = min(range(len(pairs)), key=lambda i: (counts.get(pairs[i], 0), pairs[i], i))
        index[pairs[at]].add((at, len(window)))
    index = dict(index)
    alone = any(len(p) == 1 for p in index)

    def match(words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        spans, items = [], set()
        for shingles in (pairs_of(words) if len(words) > 1 else [], [(w,) for w in words] if alone else []):
            if index.keys().isdisjoint(shingles):
                continue
            for i, shingle in enumerate(shingles):
                for at, length in index.get(shingle, ()):
                    start = i - at
                    if start >= 0 and start + length <= len(words):
                        found = windows.get(tuple(words[start:start + length]))
                        if found:
                            spans.append((start, start + length))
                            items |= found
        return spans, items

    @F.pandas_udf(MATCH)
    def udf(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        out = []
        for text, old, known in zip(texts, spans, items):
            words = (text or b"").translate(ALNUM).split()
            new, found = match(words)
            new += zip(old[::2], old[1::2])
            merged: list[int] = []
            for start, end in sorted(new):
                if merged and start <= merged[-1]:
                    merged[-1] = max(merged[-1], int(end))
                else:
                    merged += [int(start), int(end)]
            out.append((len(words), merged, sorted({i for i in found if i is not None} | set(known))))
        return pd.DataFrame(out, columns=["n_words", "spans", "items"])

    return udf


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, text: str = "text",
                  item: str = "item_id", item_text: str = "text", block_words: int = 2_000_000,
                  out: str = "passages") -> DataFrame:
    """``docs`` with ``out``: ``n_words``, ``spans`` and ``items`` of each text.

    ``spans`` has the start and end (exclusive) of each run of words that windows of the benchmark cover,
    one after the other; ``items`` the ids, as text and sorted, of the items whose windows occur. Words are
    runs of letters, digits and non-ASCII characters, A-Z in lower case. A NULL or empty text has no
    words and matches nothing, as does such an item; an item without id matches but isn't listed."""
    docs = docs.drop(out)
    content = F.col(text).cast("binary")
    none: Column = F.array().cast("array<int>")
    found = F.struct(F.lit(0).cast("long").alias("n_words"), none.alias("spans"), F.array().cast("array<string>").alias("items"))
    empty = True
    for windows in blocks(benchmark, item, item_text, length, block_words):
        udf = matcher(windows, pair_counts(docs.select(content.alias("t")), windows))
        found, empty = udf(content, found["spans"], found["items"]), False
    if empty:
        found = matcher({}, {})(content, found["spans"], found["items"])
    return docs.withColumn(out, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that contain no window of the benchmark. Options as for ``find_passages``."""
    out, = spare(docs, "passages")
    return find_passages(docs, benchmark, out=out, **options).where(F.size(F.col(out)["spans"]) == 0).drop(out)
