"""Each stage of the corpus pipeline on a small corpus made up for the test, with odd rows and columns named like those
that the stages use, and on an empty one."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "su") for b in ("ra", "n", "vo", "pli", "st", "ge", "do", "x")]
CLASHING = ["size", "source_size", "target", "copies", "copy", "judged", "passages", "kept", "class", "component_id", "document"]


def sentence(seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    shouted = [(300 + i, sentence(i).upper().replace(" ", "!! "), "s1") for i in range(20)]
    rows = [(i, sentence(i), f"s{i % 3}") for i in range(150)] + [(200 + i, sentence(3), "s0") for i in range(30)] + shouted
    rows += [(400, "before " + sentence(900, 40) + " after", "s2"), (401, None, "s2"), (402, "", None), (403, None, None)]
    docs = spark.createDataFrame([(*r, "en", 0) for r in rows], "doc_id long, text string, source string, lang string, n_chars long")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING])
    labels = [(i, 1, 0) for i in range(60)] + [(300 + i, 0, 0) for i in range(10)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", sentence(900, 40)), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_each_stage_keeps_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, corpus)
        assert set(out.columns) == {*docs.columns, *(("shard", "slot") if name == "shards" else ())}
        rows = out.collect()
        assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING)
        ids = Counter(r.doc_id for r in rows)
        everyone = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "quality":
            assert set(range(150)) <= ids.keys() and not ids.keys() & set(range(300, 320))
        elif name == "near_duplicates":
            assert len(ids.keys() & {3, *range(200, 230)}) == 1 and set(range(150)) - {3} <= ids.keys()
        elif name == "decontamination":
            assert ids.keys() == everyone - {400}
        elif name == "mixture":
            assert max(ids.values()) <= 2
        else:
            assert ids == Counter(everyone) and {r.shard for r in rows} <= set(range(16))
        assert stage(spark, docs.limit(0), corpus).count() == 0
