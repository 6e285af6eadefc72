"""Operations that compare documents, against plain brute-force versions, on texts made up
for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statewright.llm import near_dedup
from statewright.llm.components import components
from statewright.llm.decontamination import PIECE_WORDS, benchmark_hits, contamination, cut_passages, drop_contaminated
from statewright.llm.exact_dedup import drop_duplicates, duplicate_groups
from statewright.llm.mixing import mixing_rates, with_rates
from statewright.llm.near_dedup import _dealt, drop_near_duplicates, near_duplicates, shingles
from statewright.llm.quality import fit_quality
from statewright.llm.tables import Workspace
from statewright.llm.toxicity import drop_toxic, fit_toxicity

DOCS = "doc_id long, text string"


def words(seed: int, n: int, size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.mark.parametrize("route", [F.xxhash64, lambda block: F.length(block).cast("long")], ids=["hash", "colliding hash"])
def test_exact_duplicates(spark, route):
    texts = ["", None, " ", "a  b", "a\tb", "a c", "x" * 25, "x" * 24 + "y", "x" * 25, "y" + "x" * 24, "x" * 35, "a b"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(3, "a  b"), (None, "a b")], DOCS).withColumn("name", F.lit(1))
    rows = {r.doc_id: r for r in duplicate_groups(spark, docs, block_chars=10, route=route).collect()}
    groups = {0: [0, 1], 2: [2], 3: [3, 4, 11], 5: [5], 6: [6, 8], 7: [7], 9: [9], 10: [10]}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in rows.items()} == {i: (k, len(g), i == k) for k, g in groups.items() for i in g}
    assert rows[4].text_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert sorted(r.doc_id for r in drop_duplicates(spark, docs).collect()) == sorted(groups)
    assert duplicate_groups(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("drop", [drop_duplicates, drop_near_duplicates])
def test_one_row_stays_of_each_text_whatever_its_id(spark, drop):
    a, b, c, d = (" ".join(words(seed, 30)) for seed in range(4))
    rows = [(1, a), (1, a), (2, b), (2, a), (3, c), (3, b), (4, a), (None, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("name", F.lit("x"))
    kept = drop(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 9, r.text) for r in kept.collect()) == [(1, a), (2, b), (3, c), (9, d)]
    assert drop(spark, docs.where("doc_id = 4")).count() == 1


def test_contamination(spark):
    item = " ".join(words(1, 14))
    bench = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, "")], "item_id long, text string")
    clean = " ".join(words(2, 30))
    texts = [clean, f"{clean}! {item.upper()} {clean}", " ".join(item.split()[:9]), "a SHORT, item short item", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("item_id", F.lit("other"))
    rows = {r.doc_id: r for r in contamination(docs, bench).collect()}
    assert [(rows[i].n_words, rows[i].n_hit, sorted(rows[i]["items"])) for i in range(6)] == [
        (30, 0, []), (74, 14, [1]), (9, 0, []), (5, 4, [2]), (0, 0, []), (0, 0, []),
    ]
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == {0, 2, 4, 5}
    assert {r.n_hit for r in contamination(docs, bench.limit(0)).collect()} == {0}
    cut = {r.doc_id: r.text for r in cut_passages(docs, bench).collect()}
    assert (cut[1], cut[0], cut[3], cut[4]) == (f"{clean}! {clean}", clean, "a ", None)


@pytest.mark.parametrize("broadcast_words", [0, 10**6], ids=["shuffled", "broadcast"])
def test_hits_equal_brute_force_also_in_long_texts(spark, broadcast_words):
    rng = random.Random(8)
    items = [words(i, rng.choice([3, 10, 12, 25]), 40) for i in range(30)]
    texts = [words(100 + i, rng.choice([0, 5, 60, 9000]), 40) for i in range(12)]
    for k, text in enumerate(texts):  # passages at the edges of pieces, and anywhere else
        for at in (PIECE_WORDS - 12 + k, PIECE_WORDS - 3, 2 * PIECE_WORDS - 1, len(text)):
            if at <= len(text):
                text[at:at] = items[(k + at) % 30]
    expected = {}
    for i, text in enumerate(texts):
        spans = {(at, n) for item in items for n in [min(10, len(item))] for s in range(len(item) - n + 1) for at in range(len(text) - n + 1) if text[at] == item[s] and text[at : at + n] == item[s : s + n]}
        expected |= {i: sorted(spans)} if spans else {}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in benchmark_hits(docs, bench, broadcast_words=broadcast_words).collect()}
    assert found == expected


def test_clashing_columns_keep_their_values(spark):
    item = " ".join(words(1, 14))
    docs = spark.createDataFrame([(1, item, 5), (1, item, 5), (2, "other text", 6)], "doc_id long, text string, n int")
    docs = docs.select("doc_id", "text", *[F.col("n").alias(c) for c in ("_row", "_mark", "new_rate", "spans", "mark", "hit_id")])
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    labelled = docs.select("doc_id", F.when(F.col("doc_id") == 1, "a").otherwise("b").alias("domain"))
    for kept in (drop_duplicates(spark, docs), drop_near_duplicates(spark, docs), cut_passages(docs, bench), with_rates(spark, docs, labelled, {"a": 0.5, "b": 0.5})):
        assert kept.columns[:8] == docs.columns
        assert {(r.doc_id, r["_row"], r["_mark"], r.new_rate, r.spans, r.mark, r.hit_id) for r in kept.collect()} == {(1, *[5] * 6), (2, *[6] * 6)}
    assert [r.spans for r in drop_contaminated(docs, bench).collect()] == [6]


def test_a_large_group_is_not_copied_for_an_outsider(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    rows = lambda ids: spark.createDataFrame([(0, i, 0) for i in ids], "main long, node long, component long")
    for outsiders, copies in ((1, 1), (25, 3)):
        stored, asked = _dealt(rows(range(200)), rows(range(outsiders)))
        assert (stored.count(), asked.count()) == (200 * copies, outsiders * 20)
        met = stored.join(asked.withColumnRenamed("node", "other"), ["main", "block", "turn"]).select("node", "other")
        assert met.count() == met.distinct().count() == 200 * outsiders


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " ", "one two", "One  two", "one two three"]
    for group in range(12):  # groups whose members drift apart, one of them large
        base = words(100 + group, 120)
        for _ in range(40 if group == 0 else 4):
            copy = list(base)
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [set(shingles(t).tolist()) for t in texts]
    parent = list(range(len(texts)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    docs = spark.createDataFrame([*enumerate(texts), (4, "One  two")], DOCS).withColumn("size", F.lit(1))
    rows = {r.doc_id: r for r in near_duplicates(spark, docs).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == {i: (len(sets[i]), find(i)) for i in range(len(texts))}
    assert near_duplicates(spark, docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "x long, y long")
    found = {r.node: r.component for r in components(Workspace(spark, "test"), links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def labelled_texts(kind: str, n: int = 400) -> list[tuple[int, str, int]]:
    """Every fourth text is bad: shouted junk, or plain words with made-up insults."""
    rows = []
    for i in range(n):
        text, bad = words(i, 60), i % 4 == 0
        if bad and kind == "quality":
            text = [f"{w.upper()}!!" for w in text]
        if bad and kind == "toxic":
            text[5::15] = ["blockhead", "numbskull", "blockhead", "numbskull"]
        rows.append((i, " ".join(text), int(bad)))
    return rows


def test_quality_on_held_out_texts(spark):
    rows = labelled_texts("quality")
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], DOCS)
    labels = spark.createDataFrame([(i, 1 - b) for i, _, b in rows if i < 200] + [(201, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in docs.select("doc_id", fit_quality(docs.where("doc_id < 200"), labels).score(F.col("text")).alias("score")).collect()}
    assert all((scores[i] >= 0.7) == (not b) for i, _, b in rows if i >= 200)
    assert 0 <= scores[1000] == scores[1001] <= 1
    assert fit_quality(docs, labels.limit(0)).bias == fit_quality(docs.limit(0), labels.limit(0)).bias == 0


def test_toxicity_on_held_out_texts(spark):
    rows = labelled_texts("toxic")
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None)], DOCS).withColumn("toxicity", F.lit("kept"))
    labels = spark.createDataFrame([(i, b) for i, _, b in rows if i < 300], "doc_id long, toxic int")
    kept = drop_toxic(spark, docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, b in rows if not b} | {1000}
    assert {r.toxicity for r in fit_toxicity(spark, docs, labels.limit(0)).score(docs).collect()} == {0.0}


def test_few_toxicity_labels_give_their_share(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(6)], DOCS)
    for n in (2, 3):
        labels = docs.where(f"doc_id < {n}").selectExpr("doc_id", "int(doc_id = 0) AS toxic")
        scores = {r.toxicity for r in fit_toxicity(spark, docs, labels).score(docs).collect()}
        assert all(0 <= s <= 1 for s in scores)
    assert fit_toxicity(spark, docs.limit(0), labels).score(docs.limit(0)).count() == 0


def test_mixing_reaches_its_targets(spark):
    texts = [(i, " ".join(f"{'ab'[i % 4 == 0]}{w}" for w in words(i, 50, 40))) for i in range(400)] + [(1000, None)]
    docs = spark.createDataFrame(texts, DOCS)
    labelled = spark.createDataFrame([(i, "ab"[i % 4 == 0]) for i in range(200)] + [(5, None), (7, "other")], "doc_id long, domain string")
    rows = mixing_rates(spark, docs, labelled, {"a": 0.5, "b": 0.5, "absent": 1.0}).toPandas()
    tokens = (rows.n_tokens * rows.rate).to_numpy() @ np.array(rows.posterior.tolist())
    assert len(rows) == 401 and (rows.rate >= 0).all()
    assert tokens / rows.n_tokens.sum() == pytest.approx([0.5, 0.5], abs=0.01)
    plain = with_rates(spark, docs, labelled.limit(0), {"a": 1.0})
    assert plain.columns == ["doc_id", "text", "rate"] and {r.rate for r in plain.collect()} == {1.0}


def test_mixing_raises_a_rare_domain(spark):
    texts = [(i, " ".join(f"{'ab'[i % 300 == 0]}{w}" for w in words(i, 50, 40))) for i in range(1500)]
    docs = spark.createDataFrame(texts, DOCS)
    labelled = docs.select("doc_id", F.substring("text", 1, 1).alias("domain"))
    rows = mixing_rates(spark, docs, labelled, {"a": 0.88, "b": 0.12}).toPandas()
    tokens = (rows.n_tokens * rows.rate).to_numpy() @ np.array(rows.posterior.tolist())
    assert tokens / rows.n_tokens.sum() == pytest.approx([0.88, 0.12], abs=0.001)


def test_mixing_reports_targets_out_of_reach(spark, caplog):
    docs = spark.createDataFrame([(i, "the same text") for i in range(20)], DOCS)
    labelled = docs.select("doc_id", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b").alias("domain"))
    rates = [r.rate for r in mixing_rates(spark, docs, labelled, {"a": 0.9, "b": 0.1}).collect()]
    assert rates == pytest.approx([1] * 20, abs=0.01)
    assert "0.4000 away" in caplog.text
