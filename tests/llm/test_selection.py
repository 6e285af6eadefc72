"""Importance resampling, the manifest and sequence packing against plain versions, on rows
made up for the tests."""

import hashlib
import json
import math
import os
import random
import struct
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from statewright.llm import queries
from statewright.llm.importance import feature_buckets, radix_ranked, resample
from statewright.llm.manifest import fold, path_digest, prove, record_digest
from statewright.llm.packing import Capacity, WordIds, pack, plan, token_pieces
from statewright.llm.tables import Workspace, ranked

DOCS = "doc_id long, text string"


def test_ranks_within_groups(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.5 else f"g{rng.randrange(9)}", rng.randrange(50), i) for i in range(3000)]
    found = ranked(Workspace(spark, "test"), spark.createDataFrame(rows, "g string, v int, i int").repartition(7), "g", "v", "i").collect()
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[0]].append(row)
    assert {(r.g, r.rank): (r.v, r.i, r.of) for r in found} == {(g, k): (v, i, len(m)) for g, m in groups.items() for k, (_, v, i) in enumerate(m)}


def test_radix_ranks_equal_a_plain_sort(spark):
    rng = random.Random(2)
    rows = [(rng.choice([-(2**63), -5, 0, 7, 2**62, 2**63 - 1]), rng.randrange(-4000, 9000)) for _ in range(5000)]
    frame = spark.createDataFrame(rows, "a long, b long").repartition(5)
    found = radix_ranked(Workspace(spark, "test"), frame, F.bitwise_not("a"), F.col("b")).orderBy("rank").collect()
    assert [(r.a, r.b) for r in found] == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [r.rank for r in found] == list(range(1, 5001))
    assert radix_ranked(Workspace(spark, "test"), frame.limit(0), F.col("a")).count() == 0


def test_feature_buckets():
    n, found = feature_buckets("Été B2b, b2B-x".encode(), longest=2)
    words = ["Été", "b2b", "b2b", "x"]
    assert n == 4
    assert found.tolist() == [crc32(w.encode()) % 10_000 for w in words + [" ".join(p) for p in zip(words, words[1:])]]
    assert feature_buckets(None)[0] == feature_buckets(b" - ")[0] == 0


def test_resampling_equals_a_plain_version(spark):
    rng = random.Random(3)
    texts = [" ".join(f"{'ab'[i % 5 == 0]}{rng.randrange(60)}" for _ in range(rng.randrange(60))) for i in range(300)]
    rows = [*enumerate(texts), (4, texts[4]), (300, None), (301, ""), (302, "w " * 50_000), (None, texts[5])]
    docs = spark.createDataFrame(rows, DOCS).withColumn("rank", F.lit("x"))
    target = spark.createDataFrame([(" ".join(f"b{rng.randrange(60)}" for _ in range(500)),), (None,)], "text string")
    found = resample(spark, docs, target, percent=30, seed=7).collect()

    source, wanted = (Counter(b for (text,) in t for b in feature_buckets((text or "").encode())[1]) for t in ([(t,) for _, t in rows], target.collect()))
    s_all, t_all = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in range(10_000)]
    plain = []
    for i, text in rows:
        buckets = feature_buckets((text or "").encode())[1]
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        plain.append((i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in plain if r[1] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = order[: 30 * len(order) // 100]
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter(plain)
    assert [(r.doc_id, r.score) for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == [(r[0], r[3]) for r in drawn]
    assert resample(spark, docs.limit(0), target).count() == 0
    assert resample(spark, docs, target.limit(0)).where("rank IS NOT NULL").count() == 10 * len(order) // 100


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings to the left and right from the leaf up."""
    paths, covered = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        pairs = [digests[i : i + 2] for i in range(0, len(digests), 2)]
        for k, pair in enumerate(pairs):
            for i in covered[2 * k]:
                paths[i].append(("", pair[1] if len(pair) > 1 else ""))
            for i in covered[2 * k + 1] if len(pair) > 1 else []:
                paths[i].append((pair[0], ""))
        covered = [sum(covered[i : i + 2], []) for i in range(0, len(covered), 2)]
        digests = [sha(*pair) for pair in pairs]
    return digests[0], paths


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 1, "": 2, "a": 257, "b": 256, "c": 700, "é": 3, "z": 5}
    rows = [(i, g, sha(g or "-", str(i))) for g, n in sizes.items() for i in range(n)] + [(5, "z", sha("another row"))]
    records = spark.createDataFrame(rows, "tree long, lang string, leaf string").repartition(5)
    found = prove(spark, records, "lang", ["tree"], "leaf", ["tree"]).withColumns(
        {"folded": fold(F.col("leaf"), F.col("path")), "wrong": fold(F.sha2("leaf", 256), F.col("path")), "proof": path_digest(F.col("path"))}
    ).collect()
    names = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((i, leaf) for i, group, leaf in rows if group == g) for g in names}
    subs = {g: plain_tree([leaf for _, leaf in trees[g]]) for g in names}
    root, tops = plain_tree([subs[g][0] for g in names])
    paths = {(g, i, leaf): subs[g][1][k] + top for g, top in zip(names, tops) for k, (i, leaf) in enumerate(trees[g])}
    assert len(found) == len(rows) and {(r.lang, r.tree, r.leaf): [tuple(s) for s in r.path] for r in found} == paths
    assert {(r.lang, r.subroot) for r in found} == {(g, s[0]) for g, s in subs.items()}
    assert {(r.root, r.folded) for r in found} == {(root, root)} and root not in {r.wrong for r in found}
    assert all(r.proof == sha(*[left + right for left, right in paths[r.lang, r.tree, r.leaf]]) for r in found)
    assert prove(spark, records.limit(0), "lang", ["tree"], "leaf", ["tree"]).count() == 0


def test_record_digest_tells_fields_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, None, "é"), (None, "", "x" * 10**6)], "a long, b string, c string")
    found = [r[0] for r in rows.select(record_digest(*map(F.col, "abc"))).collect()]
    assert found == [sha("1:12:é-"), sha("1:1-2:é"), sha("-0:", "1000000:", "x" * 10**6)]


def test_pieces_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(4)
    letters = "aeßÉÜñ ST\n\t'' sd1²½٣.,;!§«µª×÷́Σς漢字 \u0085\x1c\x00😀İ"
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 40))) for _ in range(3000)]
    texts += [None, "", " ", "it's <|endoftext|>x<|startoftext|>", "a" * 5000, "word " * 3000, "x\n\n  y "]
    frame = spark.createDataFrame(list(enumerate(texts)), DOCS).select("doc_id", token_pieces(spark, F.col("text"), limit=50, end=9).alias("cut"))
    for row in frame.collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [9]
        parts = [(i, len(p := ids[i : i + 50]), crc32(struct.pack(f"<{len(p)}I", *p))) for i in range(0, len(ids), 50)]
        assert [tuple(p) for p in row.cut] == parts, texts[row.doc_id]
    with open(path, encoding="utf-8") as file:
        assert WordIds(json.dumps(json.load(file))).of_text(None) == b""


@pytest.mark.parametrize("capacity", [Capacity(100, 100, 10_000), Capacity(100, 4, 4_000)], ids=["tokens", "all three"])
def test_packing_fills_sequences_within_their_capacities(spark, capacity):
    rng = random.Random(5)
    rows = [(i, min(rng.choice([60, 7, rng.randrange(1, 61)]), 60)) for i in range(4000)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long").withColumn("rank", F.lit("x"))
    placed = pack(spark, pieces, capacity, order=("doc_id",)).collect()
    assert Counter((r.doc_id, r.length) for r in placed) == Counter(rows)
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for inside in sequences.values():
        inside.sort()
        lengths = [n for _, n in inside]
        assert [at for at, _ in inside] == [sum(lengths[:i]) for i in range(len(lengths))]
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents and sum(n * n for n in lengths) <= capacity.attention
    needs = [(n / capacity.tokens, 1 / capacity.documents, n * n / capacity.attention) for _, n in rows]
    alone = sum(max(need) > 0.5 for need in needs)  # no two of these fit into one sequence
    least = max(alone, *map(sum, zip(*needs)))
    assert len(sequences) <= 1.1 * least
    assert pack(spark, pieces.limit(0), capacity).count() == 0


def test_plan_takes_the_fullest_sequence_that_fits():
    rows = plan({6: 1, 5: 1, 4: 1, 1: 3}, Capacity(10, 10, 100, (1, 0, 0)))
    assert rows.tolist() == [[1, 0, 3, 1, 5], [4, 0, 1, 0, 6], [5, 0, 1, 1, 0], [6, 0, 1, 0, 0]]
    with pytest.raises(ValueError):
        plan({11: 1}, Capacity(10, 10, 100))


def test_selection_queries_on_a_folder(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    drawn, proofs, packed = (q(spark, folder) for q in (queries.target_sample, queries.dataset_manifest, queries.packed_sequences))
    assert drawn.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    assert drawn.count() == proofs.count() == docs.count() == packed.where("piece = 0").count()
    changed = docs.where("n_chars IS NOT NULL AND crc32(CAST(doc_id AS STRING)) % 7 = 0").count()
    assert proofs.where("NOT verified").count() == changed > 0
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
