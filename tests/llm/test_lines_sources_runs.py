"""Shared lines, source differences and periodic runs against brute force, on small rows made up for the test."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starfold.llm import periodic_runs, repeated_lines, source_audit

DOCS = "doc_id long, text string, lang string, source string, kept string, line string"
LONG = ["A menu line that every page has", "Alle Rechte vorbehalten, über uns", "one more line of twenty letters", "short"]


@pytest.fixture(scope="module")
def rows():
    """Documents with shared lines in other cases and between blanks, repeated rows, NULLs, and a key with two texts."""
    rng = random.Random(4)
    out = []
    for i in range(60):
        lines = [rng.choice([s, s.upper(), f" \t{s}\r", s]) for s in rng.choices(LONG, k=rng.randrange(6))]
        lines += [f"line of its own, number {rng.randrange(40)} of many" for _ in range(rng.randrange(4))]
        rng.shuffle(lines)
        out.append((i, "\n".join(lines), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None, "é"]), "x", "y"))
    out += [out[5], out[5], (7, f"{LONG[0]}\nanother text of the same key", "en", "a", None, None)]
    out += [(100, None, "en", "a", None, None), (101, "", None, None, None, None), (None, LONG[0], "fr", "a", None, None),
            (102, "\n".join(LONG[:3] * 60), "de", "b", None, None), (103, "\n\n", "xx", None, None, None)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_shared_lines_stay_in_the_latest_document(spark, rows, docs):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    having = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            having[key(line)].add(-1 if r[0] is None else r[0])
    want = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        gone = [len(key(x)) >= 20 and len(having[key(x)]) >= 3 and max(having[key(x)]) != (-1 if r[0] is None else r[0]) for x in lines]
        want.append((str(r[0]), "\n".join(x for x, g in zip(lines, gone) if not g), sum(gone)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = repeated_lines.drop_repeated_lines(docs)
    assert set(got.columns) == set(docs.columns)
    assert sorted((str(r.doc_id), r.text, r.n) for r in got.select("doc_id", "text", repeated_lines.lost_lines("kept").alias("n")).collect()) == sorted(want)
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_widespread_lines_take_the_other_way_to_the_same_result(spark):
    table = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("a line that all documents share\nown line, number "), "id").alias("text"))
    known = repeated_lines.widespread_lines(table, "doc_id", "text", 20, 64).collect()
    assert [(r.docs, r["last"]) for r in known] == [(4000, 3999)]
    left = repeated_lines.drop_repeated_lines(table).where("text LIKE 'a line%'").collect()
    assert [r.doc_id for r in left] == [3999]


def test_sources_are_compared_exactly(rows, docs):
    def terms(text):
        return "".join(c if c > "\x7f" or c.isalpha() else " " for c in lower(text or "")).split(" ")

    count, having, groups = defaultdict(Counter), defaultdict(Counter), set()
    for r in rows:
        lang, source, found = r[2] or "", r[3] or "", [t for t in terms(r[1]) if t]
        groups.add((lang, source))
        count[lang, source].update(found)
        count[lang].update(found)
        having[lang].update(set(found))
    want = []
    for lang, source in groups:
        kept = sorted(t for t, n in having[lang].items() if n >= 3)
        share = lambda g: [1 + 10**9 * (count[g][t] + 1) // (sum(count[g][x] for x in kept) + len(kept)) for t in kept]
        mine, whole = share((lang, source)), share(lang)
        pairs = [(-sum((p - q) ** 2 // q for p, q in zip(mine, share((lang, s)))), s) for l, s in groups if l == lang and s != source]
        told = [(-((p - q) ** 2 // q), t) for t, p, q in zip(kept, mine, whole) if count[lang, source][t] and p > q]
        for part, found, top in (("pair", pairs, None), ("term", told, 5)):
            want += [(lang, source, part, item, -value, i) for i, (value, item) in enumerate(sorted(found)[:top], 1)]
    assert sorted(map(tuple, source_audit.audit(docs, top=5).collect())) == sorted(want)
    assert source_audit.audit(docs.limit(0)).count() == 0


def all_runs(t, repeats=4, least=6):
    out = []
    for q in range(1, len(t) // repeats + 1):
        i = 0
        while i + q < len(t):
            start = i
            while i + q < len(t) and t[i] == t[i + q]:
                i += 1
            size = i + q - start
            if size >= max(least, repeats * q) and not any(q % p == 0 and (start, size, p) in out for p in range(1, q)):
                out.append((start, size, q))
            i += i == start
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_period():
    rng = random.Random(2)
    for _ in range(3000):
        t = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(70))]
        for _ in range(rng.randrange(4)):  # repeats within repeats
            start, q = rng.randrange(len(t) + 1), rng.randrange(1, 12)
            for i in range(start + q, min(len(t), start + q * rng.randrange(2, 9) + rng.randrange(q))):
                t[i] = t[i - q]
        assert periodic_runs.find_runs(t) == all_runs(t)


def test_runs_of_documents(spark):
    texts = ["x " * 9 + "end", "so it goes " * 5 + "on", None, "", " \n", "all words differ here", "a b " * 30_000]
    table = spark.createDataFrame([(t, "old") for t in [*texts, texts[0]]], "text string, repetition string")
    got = [(r.text, [tuple(x) for x in r.repetition.runs], r.repetition.collapsed) for r in periodic_runs.mark_runs(table).collect()]
    assert got[0] == got[-1] == (texts[0], [(0, 9, 1)], "x end")
    assert got[1][1:] == ([(0, 15, 3)], "so it goes on") and got[6][1:] == ([(0, 60_000, 2)], "a b")
    assert [g[1:] for g in got[2:6]] == [([], "")] * 3 + [([], texts[5])]
    assert periodic_runs.mark_runs(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.mark_runs(table, repeats=3)
