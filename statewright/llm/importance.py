"""Choosing the documents that look most like a target corpus, by importance resampling.

Words and runs of words are hashed into a fixed number of buckets.  The share of each bucket
in the target against its share in the source gives the bucket's gain, and the sum of gains
over a document its weight.  Random noise with a Gumbel distribution added to the weights
turns taking the highest scores into sampling without replacement, in proportion to the
weights' exponentials.  The noise depends on the document's id and a seed only.

The scores are ranked by a radix sort that starts with the least significant digit.  Each
pass keeps the order of rows that agree in its digit, so after the last pass the rows stand
in the order of the whole key.  A row's destination is the number of rows with a smaller
digit, plus those with the same digit in earlier blocks, plus its place within its block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statewright.llm.tables import Workspace

BUCKETS = 10_000
#: Added to every bucket's count when gains are worked out.
SMOOTHING = 1
#: Bits of one digit; a pass brings that many values' counts to the driver, 4096.
DIGIT_BITS = 12
#: Rows numbered together in a pass; a power of two.
BLOCK_BITS = 12
SIGN = -(2**63)

#: ASCII letters in lower case, digits, and bytes of other characters; anything else separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def feature_buckets(text: bytes | None, longest: int = 1, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of every run of 1 to ``longest`` words."""
    words = text.translate(_WORD_BYTES).split() if text else []
    runs = list(words)
    for n in range(2, longest + 1):
        runs += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text, longest, buckets)[1], minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    found = texts.select(F.col(text_col).cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row for each bucket
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target against the source, rounded down."""
    s_all, t_all = (float(c.sum() + SMOOTHING * len(c)) for c in (source, target))
    ratios = [(t + SMOOTHING) * s_all / ((s + SMOOTHING) * t_all) for s, t in zip(source.astype(float), target.astype(float))]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(seed: int, doc_id: object) -> int:
    """Thousandths of Gumbel noise for an id, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def _scored(docs: DataFrame, gain: np.ndarray, seed: int, longest: int) -> DataFrame:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for known, doc_id, text in zip(batch["known"], batch["doc_id"], batch["text"]):
                n_words, found = feature_buckets(text, longest, len(gain))
                weight = int(gain[found].sum())
                rows.append((doc_id if known else None, n_words, len(found), weight, weight + noise(seed, doc_id if known else "")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_features", "weight", "score"]).astype({"doc_id": "Int64"})

    known = F.col("doc_id").isNotNull().alias("known")
    columns = docs.select(known, F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return columns.mapInPandas(score, "doc_id long, n_words long, n_features long, weight long, score long")


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Rows with ``_at``, their place so far, replaced by their place once sorted by ``digit``."""
    rows = rows.withColumns({"_digit": digit, "_block": F.shiftright("_at", BLOCK_BITS)})
    cells = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
    totals = sorted(tuple(r) for r in cells.groupBy("_digit").agg(F.sum("_n")).collect())
    starts = accumulate((n for _, n in totals), initial=0)
    firsts = rows.sparkSession.createDataFrame([(d, s) for (d, _), s in zip(totals, starts)], "_digit long, _start long")
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(F.broadcast(firsts), "_digit")
    here = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_at")) - 1
    placed = rows.withColumn("_here", here).join(offsets.drop("_n"), ["_digit", "_block"])
    return placed.withColumn("_at", F.col("_start") + F.col("_earlier") + F.col("_here")).drop("_digit", "_block", "_start", "_earlier", "_here")


def radix_ranked(work: Workspace, rows: DataFrame, *keys: Column) -> DataFrame:
    """``rows`` with ``rank``, from 1 on in ascending order of the long ``keys``, the first of
    which matters most.  Rows that agree in all keys follow each other in any order.

    Only digits in which the least and the greatest key differ need a pass.  No window holds
    more than 4096 rows of the table, or one row for each 4096 of them.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    rows = work.store(rows.withColumns(dict(zip(names, keys))).withColumn("_at", F.monotonically_increasing_id()))
    ends = rows.agg(*[f(n) for n in names for f in (F.min, F.max)]).first()
    if ends[0] is not None:
        for i in reversed(range(len(keys))):
            differing = ((ends[2 * i] ^ ends[2 * i + 1]) & (2**64 - 1)).bit_length()
            for shift in range(0, max(1, differing), DIGIT_BITS):
                digits = F.shiftrightunsigned(F.col(names[i]).bitwiseXOR(F.lit(SIGN)), shift)
                rows = work.store(_counting_pass(rows, digits.bitwiseAND(F.lit(2**DIGIT_BITS - 1))))
    return rows.withColumn("rank", F.col("_at") + 1).drop("_at", *names)


def resample(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    seed: int = 2024,
    buckets: int = BUCKETS,
) -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight, score, and rank if it is drawn.

    Of the documents with ``least_words`` words, ``percent`` in a hundred are drawn (rounded
    down), those with the highest scores; equal scores go by the smaller id.  ``docs`` has
    doc_id and text, ``target`` has text; other columns are ignored.  A NULL text has no
    words.  A repeated row takes part each time it occurs.  Rows without an id have noise of
    their own, the same for all, and come before others of the same score.  An empty target
    gives every bucket a share as if it had been seen equally often.
    """
    work = Workspace(spark, "importance")
    gain = gains(bucket_counts(docs, "text", longest, buckets), bucket_counts(target, "text", longest, buckets))
    scored = work.store(_scored(docs, gain, seed, longest))
    long_enough = F.col("n_words") >= least_words
    order = radix_ranked(work, scored.where(long_enough), F.bitwise_not("score"), F.coalesce("doc_id", F.lit(SIGN)))
    drawn = percent * order.count() // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return order.withColumn("rank", rank).unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
