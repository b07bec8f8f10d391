"""Stretches of text that repeat with a short period, such as a stuck generator leaves, found while reading.

A *run* is a stretch of words that repeats with period q (words q apart are the same) and that no neighbour
extends. Words are taken one by one. Whenever a block whose length is a power of two is complete, it becomes a
catcher: if the same block also ends q words earlier, q no more than its length, the text ends in a square of
period q. The places where it could end are those of its last word, which are linked, so in ordinary text a
catcher hardly ever has anything to compare. A caught square is followed back to where it began and becomes a live
run. Each word that follows is compared with the one q before it, which either extends the run or ends it.

Blocks of length m start at every multiple of m / 2 and catch periods above m / 2. A run of four periods or more
holds such a block and its copy, wherever it begins, so none is missed. The smallest q that fits a block is the
run's smallest period, since any other period of so long a stretch is a multiple of it.

A document is read in one go by one task. Nothing is shuffled, and memory is that of the words of one document.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def caught(words: list[bytes], before: list[int], end: int, block: int) -> int:
    """The smallest period, up to ``block``, of the square that ends with the last ``block`` words before ``end``; 0 if
    there is none. ``before`` links each word to its previous place."""
    at, least = before[end - 1], max(end - 1 - block, block - 1)
    while at >= least:
        q = end - 1 - at
        near = 2
        while near < block and words[end - near:end] == words[end - near - q:end - q]:
            near *= 4  # most places differ close by
        if near >= block and words[end - block:end] == words[end - block - q:end - q]:
            return q
        at = before[at]
    return 0


def find_runs(words: list[bytes], repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """All runs of at least ``repeats`` periods (four or more) and ``least`` words: (start, length, period), in order."""
    last: dict[bytes, int] = {}
    before: list[int] = []
    live: dict[int, int] = {}  # period -> start of the run that the latest word belongs to
    found = []

    def close(q: int, end: int) -> None:
        start = live.pop(q)
        if end - start >= max(least, repeats * q):
            found.append((start, end - start, q))

    for i, word in enumerate(words):
        at = last.get(word, -1)
        before.append(at)
        last[word] = i
        if live:
            for q in [q for q in live if word != words[i - q]]:
                close(q, i)
        end = i + 1
        largest = 2 * (end & -end)  # the longest block that ends here
        if at < 0 or i - at > largest:
            continue
        block = 1 << (i - at - 1).bit_length()  # no period is shorter than the way to the word's last place
        while block <= largest and block < end:
            # Within a live run, longer blocks can catch nothing but multiples of its period.
            if not live or not any(q <= block and end - start >= 2 * block for q, start in live.items()):
                q = caught(words, before, end, block)
                if q and q not in live:
                    start = end - block - q
                    while start and words[start - 1] == words[start - 1 + q]:
                        start -= 1
                    live[q] = start
            block *= 2
    for q in list(live):
        close(q, len(words))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run, only the first period stays."""
    kept, at = [], 0
    for start, end in sorted((start + q, start + length) for start, length, q in runs):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


def mark_runs(docs: DataFrame, repeats: int = 4, least: int = 6, text: str = "text", out: str = "repetition") -> DataFrame:
    """``docs`` with ``out``: ``runs`` (``start`` and ``length`` in words, ``period``), by start and period, and
    ``collapsed``, the words of the text without repetitions, joined by blanks.

    Words lie between ASCII white space. Runs have at least ``repeats`` periods, four or more, and ``least`` words.
    NULL and empty texts have no runs and collapse to an empty text. A column already named ``out`` is replaced."""
    if repeats < 4:
        raise ValueError("runs of fewer than four periods are not all caught")

    @F.pandas_udf(RUNS)
    def mark(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            words = (t or b"").split()
            runs = find_runs(words, repeats, least)
            rows.append((runs, b" ".join(collapse(words, runs) if runs else words).decode()))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.withColumn(out, mark(F.col(text).cast("binary")))
