"""Each corpus operator against a brute-force version or a law, on small rows made up for the test, odd ones included."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starfold.llm import (context_tree, decontamination, language, mixing, neighbours, quality, sharding, similarity,
                          token_rollup, unigram, url_rules)

DOCS = "doc_id long, text string, lang string, source string, shard string, size string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "su") for b in ("ra", "n", "vo", "pli", "st", "ge", "do", "x")]


def sentence(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, NULLs in each column, empty and long texts, repeated rows, and names that operators use."""
    long_one = sentence(99, 20_000)
    near = sentence(5, 120).split()
    near[60] = "changed"
    rows = [(i, sentence(i, 60), "aa", f"s{i % 3}", "x", "y") for i in range(40)]
    rows += [(100 + i, sentence(3, 60), "aa", "s0", None, None) for i in range(30)]
    rows += [(200, sentence(5, 120), "aa", "s1", "", ""), (201, " ".join(near), "aa", None, "", ""), (202, long_one, None, "s1", "", ""),
             (203, None, "aa", "s1", "", ""), (204, "", "aa", "s2", "", ""), (205, "one two", "aa", "s2", "", ""),
             (206, "ONE  two", "aa", "s2", "", ""), (207, "?!", None, "s2", "", ""), (207, "?!", None, "s2", "", ""),
             (None, "no key here", "aa", "s2", "", "")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_shards(docs, none):
    rows = sharding.number_slots(sharding.assign_shards(docs, shards=4)).collect()
    assert len(rows) == docs.count() and rows[0].asDict().keys() == {*docs.columns, "slot"}
    shards, slots, size = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        shards[r.text].add(r.shard)
        slots[r.shard].append(r.slot)
        size[r.shard] += len((r.text or "").encode()) + 1
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rest = sorted(size.values())[:-2]  # a long text and a text of 31 copies each exceed a shard's part
    assert max(rest) - min(rest) < 800
    assert sharding.number_slots(sharding.assign_shards(none)).count() == 0


def test_differencing_is_tight():
    sizes = np.random.default_rng(1).integers(1, 10_000, 500).tolist()
    total = np.bincount(sharding.difference(sizes, 16), sizes)
    assert total.max() - total.min() <= 5 and total.sum() == sum(sizes)


def test_mix(docs, none, spark):
    weights = spark.createDataFrame([("s0", 3), ("s1", 1), ("s2", 2), (None, 1)], "source string, weight int")
    plan = mixing.plan_mix(docs, weights, share=1.5, max_rate=2.0)
    rows = plan.collect()
    assert len(rows) == docs.count() and max(r.copies for r in rows) <= 2
    size, target = {r.source: r.source_size for r in rows}, {r.source: r.target for r in rows}
    budget, open_ = 1.5 * sum(size.values()), set(size)
    weight, want = {"s0": 3, "s1": 1, "s2": 2, None: 1}, {}
    while open_:  # reshare what is over the ceilings until nothing is
        level = (budget - sum(want.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 2 * size[s]}
        want |= {s: 2 * size[s] for s in over} if over else {s: weight[s] * level for s in open_}
        open_ = open_ - over if over else set()
    assert target == pytest.approx(want)
    assert mixing.emit(plan).count() == sum(r.copies for r in rows)
    assert sorted(map(str, plan.collect())) == sorted(map(str, rows))
    assert mixing.plan_mix(none, weights).count() == 0


def test_url_rules(spark):
    rules = [url_rules.Rule("org/", "allow"), url_rules.Rule("example.org/en/1", "block"), url_rules.Rule("a.com/*/ads/", "block"),
             url_rules.Rule("com/x/", "allow")]
    urls = {"http://Example.org/en/12?q": "example.org/en/1", "http://example.org/EN/1": "org/", "http://myexample.org/en/1": "org/",
            "http://org": None, "x://b.a.com/p/q/ads/z": "a.com/*/ads/", "x://a.com/x/ads": "com/x/", None: None, "": None, "org/": None,
            "http://e.org?/x": None}
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, judged string")
    got = {r.url: r for r in url_rules.judge_urls(pages, rules, default="block").collect()}
    assert {u: r.rule for u, r in got.items()} == urls
    assert got[None].host == "" and got[None].verdict == "block" and got["http://Example.org/en/12?q"].path == "/en/12"
    assert url_rules.judge_urls(pages, []).where("verdict = 'allow'").count() == len(urls)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("block_words", [5, 1_000_000])
def test_benchmark_passages(spark, docs, none, block_words):
    items = [(1, sentence(3, 60)), (2, " ".join(sentence(5, 120).split()[30:55])), (3, "one, TWO!"), (4, None), (5, ""), (6, "here"), (7, sentence(777, 12))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: (t or "").encode().translate(decontamination.ALNUM).split()
    for r in decontamination.find_passages(docs, bench, block_words=block_words).collect():
        words, hit, found = split(r.text), set(), set()
        for item, text in items:
            w = split(text)
            for window in [w[i:i + 10] for i in range(max(1, len(w) - 9))] if w else []:
                for i in range(len(words) - len(window) + 1):
                    if words[i:i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(str(item))
        spans = r.passages.spans
        assert {i for a, b in zip(spans[::2], spans[1::2]) for i in range(a, b)} == hit, r.doc_id
        assert r.passages["items"] == sorted(found) and r.passages.n_words == len(words)
    assert decontamination.drop_contaminated(none, bench).count() == 0
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_similar_documents(spark, docs, none):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    base = sentence(1000, 100).split()
    for i in range(60):  # one group of near copies, some of them too far from most others
        edited, rng = list(base), random.Random(i)
        for _ in range(i % 6):
            edited[rng.randrange(100)] = f"new{rng.random()}"
        rows.append((1000 + i, " ".join(edited)))
    sets = {}
    for k, t in rows:
        w = (t or "").encode().lower().split()
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    keys = sorted(k for k in sets if k is not None)
    group = {k: k for k in keys}
    for a in keys:
        for b in keys:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = similarity.similar_groups(table).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(k, len(sets[k]), group[k]) for k in keys}
    kept = Counter(r.doc_id for r in similarity.drop_similar(table).collect())
    assert kept == Counter([*set(group.values()), None])
    assert similarity.drop_similar(none).count() == 0


def test_languages(spark, none):
    made_up = {"aa": "kato lomi surato", "bb": "zweg xrüb gnork", "cc": "éveau oique ètre"}
    rows = [(f"{' '.join(random.Random(i).choices(t.split(), k=30))}", name) for name, t in made_up.items() for i in range(20)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    ask = spark.createDataFrame([("surato kato lomi",), ("GNORK zweg xrüb",), (None,), ("",), ("12 !?",),
                                 ("kato lomi surato " * 30 + "éveau oique ètre " * 10,)], "text string")
    got = {r.text: r.language for r in language.identify(ask, model).collect()}
    assert [got[t].name for t in ("surato kato lomi", "GNORK zweg xrüb", None, "", "12 !?")] == ["aa", "bb", "und", "und", "und"]
    both = next(v for t, v in got.items() if t and len(t) > 100)
    assert both.languages == ["aa", "cc"] and both.shares[0] == pytest.approx(0.75, abs=0.08)
    assert language.identify(ask, language.learn(none)).where("language.name = 'und'").count() == 6


def test_context_tree_is_a_distribution(spark, docs, none):
    tree = context_tree.learn(docs, depth=3)
    for before in (b"\0\0\0", b"ter", b"\xff\xfe\xfd"):
        runs = np.array([int.from_bytes(before + bytes([b]), "big") for b in range(256)], np.uint64)
        assert (2.0 ** -tree.bits(runs)).sum() == pytest.approx(1, abs=1e-5)
    got = {r.text: r.code_length for r in context_tree.score(docs, tree).collect()}
    assert got[None] == got[""] > 0 and got[sentence(3, 60)] < 8 * len(sentence(3, 60)) / 3
    assert context_tree.score(docs, context_tree.learn(none)).where("code_length > 0").count() == docs.count()
    assert context_tree.score(none, tree).count() == 0


def test_context_tree_keeps_rare_contexts(docs):
    tree = context_tree.learn(docs, depth=3)
    seen = defaultdict(Counter)  # context -> next bit, for contexts of bytes and the bits already known
    texts = [(r.text or "").encode().lower() for r in docs.collect()]
    steps = lambda t: [(t[i - 3:i], f"{t[i]:08b}"[:k], int(f"{t[i]:08b}"[k])) for i in range(3, len(t)) for k in range(8)]
    for t in texts:
        for before, known, bit in steps(bytes(3) + t + b"\0"):
            for d in range(4):
                seen[before[3 - d:], known][bit] += 1
    below = defaultdict(list)
    for before, known in seen:
        if before:
            below[before[1:], known].append((before, known))
    own = lambda c: math.lgamma(c[0] + 0.5) + math.lgamma(c[1] + 0.5) - math.lgamma(c[0] + c[1] + 1) - math.log(math.pi)
    total, weight = {}, {}
    for node in sorted(seen, key=lambda n: -len(n[0])):
        mine, longer = own(seen[node]), sum(total[n] for n in below[node])
        total[node] = np.logaddexp(mine, longer) - math.log(2) if below[node] else mine
        weight[node] = math.exp(mine - math.log(2) - total[node]) if below[node] else 1

    def bits(before, known, bit):
        settled, left = 0, 1
        for d in range(4):
            node = before[3 - d:], known
            one = (seen[node][1] + 0.5) / (seen[node].total() + 1)
            if d == 3 or (before[2 - d:], known) not in seen:
                return -math.log2(abs(1 - bit - settled - left * one))
            settled, left = settled + left * weight[node] * one, left * (1 - weight[node])

    want = {t: sum(bits(*s) for s in steps(bytes(3) + t + b"\0")) for t in {*texts} if len(t) < 2000}
    for common in (0, 100, 1_000_000):
        got = {(r.text or "").encode().lower(): r.code_length for r in context_tree.score(docs, tree, common=common).collect()}
        assert {t: got[t] for t in want} == pytest.approx(want, rel=1e-4)


def test_word_frequencies(docs):
    texts = [r.text for r in docs.collect()]
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    seen = Counter(w for t in texts for w in tokens(t))
    counts = unigram.count_words(docs)
    for common in (0, 10, 1000):
        for r in unigram.score(docs.withColumn("t", F.col("text")), counts, common=common).collect():
            want = sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in tokens(r.t))
            assert (r.n_tokens, r.n_known) == (len(tokens(r.t)),) * 2 and r.base_score == pytest.approx(want)


def test_token_rollup(spark, docs, tmp_path):
    ranks = tmp_path / "bytes.tiktoken"  # a tokenizer without merges: a token per byte
    from base64 import b64encode
    ranks.write_text("\n".join(f"{b64encode(bytes([i])).decode()} {i}" for i in range(256)))
    rollup = token_rollup.TokenRollup(spark, f"{tmp_path}/totals", {"bytes": str(ranks)})
    assert rollup.totals().count() == 0
    added = docs.select("text", "source", "lang", F.lit(1).alias("sign"))
    assert rollup.commit("1", added) and not rollup.commit("1", added)
    want = defaultdict(lambda: [0, 0])
    for r in docs.collect():
        want[r.source, r.lang][0] += len((r.text or "").encode())
        want[r.source, r.lang][1] += 1
    got = {(r.source, r.lang): [r.tokens, r.documents] for r in rollup.totals().collect()}
    assert got == dict(want)
    assert rollup.commit("2", added.withColumn("sign", F.lit(-1))) and rollup.totals().count() == 0


@pytest.mark.parametrize("sightings", [10**6, 10**9, 10**15])
def test_byte_model_is_never_certain(sightings):
    runs = np.array([ord("a") << 8 | ord("b"), ord("b") << 8 | ord("a")], np.uint64)
    nodes = context_tree.levels(runs, np.array([sightings, 1]), range(2))
    model = context_tree.sink(nodes, context_tree.rise(nodes, 0)[1], 0)[0]
    after_a = (np.uint64(ord("a") << 8) | np.arange(256, dtype=np.uint64))
    bits = model.bits(after_a)
    assert np.isfinite(bits).all() and bits[ord("c")] > 15 and (2.0**-bits).sum() == pytest.approx(1)


def test_quality(spark, none):
    # Made-up documents: plain ones, shouted ones, repeated ones, and ones with insults.
    plain = [sentence(i, 80).capitalize() + "." for i in range(150)]
    bad = [sentence(i, 80).upper().replace(" ", "!! ") for i in range(20)] + [f"{w} " * 60 for w in WORDS[:20]]
    toxic = [sentence(i, 80) + " you stupid pathetic idiot" for i in range(20)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(plain + bad + toxic + [None, ""])], "doc_id long, text string")
    got = {r.text: r.judged for r in quality.classify(table, quality.learn(table)).collect()}
    assert all(got[t].accepted for t in plain) and not any(got[t].accepted for t in bad + toxic)
    assert got[None] == got[""]
    assert quality.classify(none, quality.learn(none)).count() == 0


def test_quality_learns_from_documents_that_nobody_judged(spark):
    # Made-up documents. "grubnak" stands beside listed insults, but only where nobody has judged.
    plain = [sentence(i, 80) for i in range(200)]
    judged = plain[:60] + [sentence(i, 80) + " you stupid pathetic idiot" for i in range(300, 320)]
    others = plain[60:] + [sentence(i, 80) + " grubnak you stupid pathetic idiot" for i in range(400, 460)]
    table = spark.createDataFrame(list(enumerate(judged + others)), "doc_id long, text string")
    people = spark.createDataFrame([(i, 0, int(i >= 60)) for i in range(80)], "doc_id long, junk int, toxic int")
    ask = spark.createDataFrame([(sentence(500, 80),), (sentence(500, 80) + " grubnak",)], "text string")
    known, new = (r.judged.toxic for r in quality.classify(ask, quality.learn(table, people)).orderBy("text").collect())
    assert new > 2 * known


def test_neighbours(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.normal(size=16).tolist() for i in range(1500)}
    vectors |= {2000 + i: vectors[0] for i in range(300)}
    odd = {3000: None, 3100: [0.0] * 16, 3200: [math.nan] * 16, 3300: [None] * 16}
    table = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.search(table, F.col("vec_id") % 100 == 0, beam=60).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    keys, x = np.array(list(vectors)), np.array(list(vectors.values()), np.float32).astype(float)
    right = 0
    for q in keys[keys % 100 == 0].tolist():
        d = np.sqrt(((x - x[keys == q]) ** 2).sum(1))
        want = [int(keys[i]) for i in np.lexsort((keys, d)) if keys[i] != q][:10]
        right += len({v for v, _ in got[q]} & set(want)) / 10
        assert all(s == pytest.approx(d[keys == v][0]) for v, s in got[q])
    assert [v for v, _ in got[0]] == list(range(2000, 2010))
    assert right / len(got) >= 0.9 and not got.keys() & odd.keys()
    assert neighbours.search(table.limit(0), F.lit(True)).count() == 0


def true_neighbours(x, q, k):
    d = ((x - x[q]) ** 2).sum(1)
    d[q] = np.inf
    return set(np.argsort(d)[:k].tolist())


def test_neighbours_beside_an_outlier_and_near_copies(spark):
    x = np.random.default_rng(1).normal(size=(3000, 16))
    x[:1000] = x[0] + x[:1000] * 0.001
    x[2999] *= 300
    x = x.astype(np.float32).astype(float)
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<float>")
    got = defaultdict(set)
    for r in neighbours.search(table, F.col("vec_id") % 50 == 0, beam=40).collect():
        got[r.query_id].add(r.vec_id)
    share = [len(got[q] & true_neighbours(x, q, 10)) / 10 for q in range(0, 3000, 50)]
    assert np.mean(share[:20]) >= 0.9 and np.mean(share[20:]) >= 0.9


def test_neighbour_graph_is_refined_until_it_settles(spark):
    x = np.random.default_rng(2).normal(size=(6000, 6))
    nodes = spark.createDataFrame(list(enumerate(x.tolist())), "id long, v array<double>")
    neighbours.checkpoint_dir(spark)
    near = {r.id: {e.w for e in r.near} for r in neighbours.build_graph(nodes, degree=10, block=20).where("id % 60 = 0").collect()}
    assert np.mean([len(near[q] & true_neighbours(x, q, 10)) / 10 for q in near]) >= 0.9
