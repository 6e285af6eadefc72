"""Scoring texts with a word model smoothed by deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word before it,
how often it occurs at all, and a uniform one for new words.  How far the first can be
trusted depends on how often the context was seen, so contexts are put in buckets by their
count and each bucket has its own weights.  The weights maximise the likelihood of held-out
parts of the training text, from whose counts the part itself is deleted, by
expectation-maximisation.

The counts grow with the corpus, so they are never gathered in one place.  Documents are
dealt into chunks.  Each chunk sends its distinct n-grams once to the tasks that add them
up, each of which owns a range of hash values, and gets back the totals in the same order.
N-grams are told apart by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.llm.hashing import mix
from statewright.llm.tables import Workspace

CHUNK_BYTES = 6 << 20
LEAST_CHUNKS = 12
CONTEXT_BUCKETS = 24
#: Width of the bins, in natural logarithms, into which probabilities are put for learning.
BIN = 0.25
START = np.uint64(1)
RESULT = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end token after each text, and tokens per text."""
    known: dict[bytes, int] = {}
    parts, end = [], np.array([xxhash.xxh3_64_intdigest(b" ")], np.uint64)
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        parts += [np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), end]
    lengths = np.array([len(p) + 1 for p in parts[::2]], np.int64)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), lengths


class _Chunk:
    """The n-grams of a chunk: distinct keys in order, and where each token's keys are.
    The last bit of a key tells single words (0) from pairs (1)."""

    def __init__(self, docs: pd.DataFrame):
        words, self.lengths = _tokens(docs["text"])
        first = self.lengths.cumsum() - self.lengths
        before = np.roll(words, 1)
        before[first] = START
        one = np.uint64(1)
        pairs, singles = mix(mix(before) ^ words) | one, words & ~one
        self.keys, at = np.unique(np.concatenate([singles, pairs]), return_inverse=True)
        n = len(words)
        self.word, self.pair = at[:n], at[n:]
        self.context = np.roll(self.word, 1)
        # A text starts as often as one ends.
        self.context[first] = self.word[self.lengths.cumsum() - 1]
        self.training = np.repeat(docs["training"].to_numpy(bool), self.lengths)
        used = np.concatenate([self.word[self.training], self.pair[self.training]])
        self.counts = np.bincount(used, minlength=len(self.keys)).astype(np.int64)


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, high bytes first, so that the shuffle compresses them."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype(">u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(">u8").ravel()
    return steps.astype(np.uint64).cumsum(dtype=np.uint64)


def _by_byte(values: np.ndarray) -> bytes:
    """64-bit numbers with all their first bytes first, then all second ones and so on.  Most
    totals are small, so most of it is zeros, which Spark's compression removes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _send_counts(ranges: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    borders = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)

    def send(docs: pd.DataFrame) -> pd.DataFrame:
        chunk = _Chunk(docs)
        cuts = [0, *np.searchsorted(chunk.keys, borders), len(chunk.keys)]
        parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pd.DataFrame({
            "range": [k for k, _, _ in parts], "chunk": docs["chunk"].iloc[0],
            "keys": [_packed(chunk.keys[a:b]) for _, a, b in parts],
            "counts": [chunk.counts[a:b].astype(np.uint32).tobytes() for _, a, b in parts],
        })

    return send


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    """Totals for each chunk, in the order of its keys; the first row also has the range's
    number of training tokens and of distinct words in them."""
    keys = [_unpacked(k) for k in parts["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in parts["counts"]])
    totals = np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.uint64)
    words = totals[(distinct & np.uint64(1)) == 0]
    ends = np.cumsum([len(k) for k in keys])
    rest = [0] * (len(keys) - 1)
    return pd.DataFrame({
        "chunk": parts["chunk"], "range": parts["range"], "totals": [_by_byte(totals[at[e - len(k) : e]]) for k, e in zip(keys, ends)],
        "tokens": [int(words.sum()), *rest], "words": [int((words > 0).sum()), *rest],
    })


def _totals(parts: pd.DataFrame) -> np.ndarray:
    return np.concatenate([np.zeros(0), *map(_from_bytes, parts.sort_values("range")["totals"])])


def _estimates(chunk: _Chunk, totals: np.ndarray, tokens: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's context bucket, and its pair and single-word estimates."""
    seen = totals[chunk.context]
    bucket = np.minimum(np.log2(seen + 1).astype(np.int64), CONTEXT_BUCKETS - 1)
    return bucket, totals[chunk.pair] / np.maximum(seen, 1), totals[chunk.word] / max(tokens, 1)


def _held_out_events(tokens: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def collect(docs: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        columns = ["bucket", "pair", "word"]
        if not len(docs):
            return pd.DataFrame(columns=[*columns, "events"], dtype="int64")
        chunk = _Chunk(docs)
        left = _totals(parts) - chunk.counts
        with np.errstate(divide="ignore"):
            bucket, *shares = _estimates(chunk, left, tokens - chunk.training.sum())
            bins = [np.where(p > 0, np.round(np.log(p) / BIN), 1).astype(np.int64) for p in shares]
        events = pd.DataFrame(dict(zip(columns, [bucket, *bins])))[chunk.training]
        return events.groupby(columns).size().reset_index(name="events")

    return collect


def mixture_weights(events: pd.DataFrame, uniform: float, steps: int = 60) -> np.ndarray:
    """Weights of pair, word and uniform estimate for each context bucket.  A bin of 1
    means that the estimate is zero.  A bucket without events takes the weights below it."""
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    for bucket in range(CONTEXT_BUCKETS):
        own = events[events["bucket"] == bucket]
        w = weights[max(0, bucket - 1)].copy()
        if len(own):
            w = np.full(3, 1 / 3)
            p = np.column_stack([*(np.where(own[c] == 1, 0, np.exp(own[c] * BIN)) for c in ("pair", "word")), np.full(len(own), uniform)])
            n = own["events"].to_numpy(np.float64)
            for _ in range(steps):
                share = p * w
                w = (share / share.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) / n.sum()
            w = 0.999 * w + 0.001 / 3  # new text may hold what no held-out part did
        weights[bucket] = w
    return weights


def _score(tokens: int, words: int, weights: np.ndarray) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def score(docs: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        if not len(docs):
            return pd.DataFrame({c.split()[0]: [] for c in RESULT.split(", ")})
        chunk, totals = _Chunk(docs), _totals(parts)
        bucket, pair, word = _estimates(chunk, totals, tokens)
        w = weights[bucket]
        seen = totals[chunk.word]
        first = chunk.lengths.cumsum() - chunk.lengths
        mixed = np.log10(w[:, 0] * pair + w[:, 1] * word + w[:, 2] / (words + 1))
        base = np.log10((seen + 1) / (tokens + words + 1))
        return pd.DataFrame({
            "doc_id": docs["doc_id"], "n_tokens": chunk.lengths, "n_known": np.add.reduceat((seen > 0).astype(np.int64), first),
            "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(mixed, first),
        })

    return score


def score_texts(spark: SparkSession, docs: DataFrame, training: Column) -> DataFrame:
    """One row per document row: doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one single-word model) and score, both log10.

    The model learns from the rows where ``training`` holds (NULL: not).  Words lie between
    ASCII white space, with A to Z in lower case, and an end token follows every text, so
    NULL and empty texts have one token.  Repeated rows count each time and are scored
    each; other columns are ignored.
    """
    work = Workspace(spark, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(LEAST_CHUNKS, -(-size // CHUNK_BYTES))
    chunk = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)).alias("chunk")
    dealt = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"), chunk)
    sent = dealt.groupBy("chunk").applyInPandas(_send_counts(chunks), "range long, chunk long, keys binary, counts binary")
    totals = work.store(sent.groupBy("range").applyInPandas(_add_up, "chunk long, range long, totals binary, tokens long, words long"))
    stats = totals.agg(F.sum("tokens"), F.sum("words")).first()
    tokens, words = stats[0] or 0, stats[1] or 0
    returned = totals.select(F.col("chunk").alias("chunk"), "range", "totals")

    # Every chunk is held out once: its own counts are taken from the totals.
    events = dealt.groupBy("chunk").cogroup(returned.groupBy("chunk")).applyInPandas(
        _held_out_events(tokens), "bucket long, pair long, word long, events long"
    )
    # As many rows as there are bins, whatever the size of the corpus.
    weights = mixture_weights(events.groupBy("bucket", "pair", "word").agg(F.sum("events").alias("events")).toPandas(), 1 / (words + 1))
    scored = dealt.groupBy("chunk").cogroup(returned.groupBy("chunk")).applyInPandas(_score(tokens, words, weights), RESULT)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
