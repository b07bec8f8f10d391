"""Allow and block rules for URLs, found through their rarest literal token.

A rule is a host and the start of a path, such as ``example.org/en/``, where ``*`` in the path stands
for any characters. It fits the host and all its subdomains. Every rule is indexed under one token: of
the host labels and path segments that any fitting URL must contain whole, the one that the fewest URLs
of the corpus contain. The tokens of a URL fetch candidate rules from that index, and only those run
their regular expression, so the work per URL does not grow with the number of rules.

Rules are an argument and the index is as large as they are; URLs are judged where they lie, without a
shuffle, so a host with a third of all pages is no burden.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm.columns import spare

HOST = r"://([^/?#]*)"
PATH = r"://[^/?#]*([^?#]*)"
BREAKS = re.compile(r"[./*]")


@dataclass(frozen=True)
class Rule:
    """``place`` is ``host/path``; ``verdict`` is what a URL gets for which this is the longest fitting rule."""

    place: str
    verdict: str

    def pattern(self) -> str:
        """A regular expression over host and path together."""
        return r"(?:[^/]*\.)?" + ".*".join(map(re.escape, self.place.split("*")))

    def tokens(self) -> set[str]:
        """Host labels and path segments that every fitting URL has whole. What follows the last break
        may go on in the URL, and what touches a ``*`` may be part of a longer segment."""
        parts, at = [], 0
        for cut in BREAKS.finditer(self.place):
            if cut[0] != "*" and (at == 0 or self.place[at - 1] != "*"):
                parts.append(self.place[at:cut.start()])
            at = cut.end()
        return {p for p in parts if p}


def lower_ascii(text: Column) -> Column:
    """Only A-Z in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL or a text without ``://``. They
    count from the first ``://``; the host ends at ``/``, ``?`` or ``#``, the path at ``?`` or ``#``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return lower_ascii(part(HOST)), part(PATH)


def token_counts(places: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many rows of ``places`` (column ``place``) contain each of ``tokens``."""
    wanted = places.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    found = (places.select(F.explode(F.array_distinct(F.split("place", "[./]"))).alias("token"))
             .join(F.broadcast(wanted), "token").groupBy("token").count())
    return {r["token"]: r["count"] for r in found.collect()}  # one row per token of a rule at most


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest fitting rule's place; the first given of
    equals; NULL if none fits) and ``verdict`` (the rule's, else ``default``).

    NULL and malformed URLs have no host, fit no rule and get ``default``. Columns of these names in
    ``pages`` are replaced."""
    host, path = split_url(F.col(url))
    counts = token_counts(pages.select(F.concat(host, path).alias("place")),
                          set().union(*(r.tokens() for r in rules))) if rules else {}
    index: dict[str | None, list[int]] = defaultdict(list)
    for i in sorted(range(len(rules)), key=lambda i: (-len(rules[i].place), i)):
        index[min(rules[i].tokens(), key=lambda t: (counts.get(t, 0), t), default=None)].append(i)
    index = dict(index)
    patterns = [r.pattern() for r in rules]
    named = [(r.place, r.verdict) for r in rules]

    @F.pandas_udf("rule string, verdict string")
    def longest(places: pd.Series) -> pd.DataFrame:
        compiled: dict[int, re.Pattern] = {}

        def first(place: str) -> tuple[str | None, str]:
            found = {i for t in {None, *re.split("[./]", place)} for i in index.get(t, ())}
            for i in sorted(found, key=lambda i: (-len(named[i][0]), i)):
                if i not in compiled:
                    compiled[i] = re.compile(patterns[i], re.DOTALL)
                if compiled[i].match(place):
                    return named[i]
            return None, default

        return pd.DataFrame([first(p) for p in places], columns=["rule", "verdict"], dtype=object)

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged, = spare(pages, "judged")
    fitted = pages.select(*kept, F.struct(host.alias("host"), path.alias("path"), longest(F.concat(host, path)).alias("hit")).alias(judged))
    return fitted.select(*kept, f"{judged}.host", f"{judged}.path", f"{judged}.hit.rule", f"{judged}.hit.verdict")
