"""A toxicity classifier: boosted trees over dense features, with calibrated scores.

The lexicons are learnt from labelled documents.  One has word beginnings that hardly stand
in other than toxic documents, the other such as are merely much more frequent there.  Word
beginnings also cover inflected and compound words.  Each text is described by the density
and number of words from each lexicon, how often they stand near a
word that addresses the reader, and its capitals, punctuation and masked words.  Isotonic
regression on documents that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from statewright.llm.shapes import surface
from statewright.llm.tables import Workspace

#: Most labelled documents that the lexicon and the trees are fitted on.
SAMPLE_ROWS = 8_000
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre vos tú ti tus usted ustedes".split())
PREFIXES = (4, 5, 6, 7, 8, 10, 12)
NEAR = 3
REMEMBERED = 500_000


class _Lexicon(dict):
    """Tokens to 0, 1 (addresses the reader), 2 (begins like a term that is frequent in toxic
    texts) or 3 (begins like one that hardly stands elsewhere)."""

    def __init__(self, terms: dict[str, int]):
        super().__init__()
        self.terms = terms

    def __missing__(self, token: str) -> int:
        word = token.strip(".,;:!?\"'()[]%*$&#|-").lower()
        kind = max(self.terms.get(word[:k], 0) for k in PREFIXES) or int(word in SECOND_PERSON)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(token) <= 64:
            self[token] = kind
        return kind


def _describe(text: str | None, lexicon: _Lexicon) -> list[float]:
    tokens = (text or "").split()
    kinds = np.frombuffer(bytes(map(lexicon.__getitem__, tokens)), np.uint8)
    hits, readers = np.flatnonzero(kinds >= 2), np.flatnonzero(kinds == 1)
    near = 0
    if len(hits) and len(readers):
        at = np.searchsorted(readers, hits)
        gap = np.minimum(abs(readers[np.minimum(at, len(readers) - 1)] - hits), abs(hits - readers[np.maximum(at - 1, 0)]))
        near = int((gap <= NEAR).sum())
    n = max(1, len(tokens))
    strong = np.flatnonzero(kinds == 3)
    distinct = len({tokens[i].lower() for i in strong})
    return [len(strong) / n, float(len(strong)), float(distinct), len(hits) / n, float(len(hits)), near / n, *surface(text or "", tokens)]


def _features(text: Column, terms: dict[str, int]) -> Column:
    @F.pandas_udf(ArrayType(DoubleType()))
    def described(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = _Lexicon(terms)
        for batch in texts:
            yield pd.Series([_describe(t, lexicon) for t in batch], dtype="object")

    return array_to_vector(described(text))


def learn_lexicon(work: Workspace, rows: DataFrame, size: int = 200, ratios: tuple[float, float] = (4.0, 15.0), least_z: float = 4.5) -> dict[str, int]:
    """Up to ``size`` word beginnings for each of the two ratios, with 2 or 3 as value: they
    stand in so many times as large a share of toxic as of other documents, by a margin of
    ``least_z`` standard errors."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    starts = F.array_distinct(F.flatten(F.array(*[F.transform(words, lambda w, k=k: F.substring(w, 1, k)) for k in PREFIXES])))
    total = rows.agg(F.sum("toxic"), F.count("toxic")).first()
    toxic, other = int(total[0] or 0), int((total[1] or 0) - (total[0] or 0))
    if not toxic or not other:
        return {}
    counts = rows.select("toxic", F.explode(starts).alias("term")).groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    counts = work.store(counts.where("a >= 4"))
    p, q = F.col("a") / toxic, F.col("b") / other
    both = (F.col("a") + F.col("b")) / (toxic + other)
    z = (p - q) / F.sqrt(both * (1 - both) * (1 / toxic + 1 / other) + 1e-12)
    terms: dict[str, int] = {}
    for kind, ratio in enumerate(ratios, start=2):
        own: list[str] = []
        found = counts.where((p >= ratio * (q + 0.5 / other)) & (z >= least_z)).select("term", z.alias("z"))
        for row in found.orderBy(F.desc("z"), F.desc(F.length("term")), "term").limit(20 * size).collect():
            if len(own) < size and not any(row.term.startswith(t) or t.startswith(row.term) for t in own):
                own.append(row.term)
        terms |= dict.fromkeys(own, kind)
    return terms


@dataclass
class ToxicityModel:
    terms: dict[str, int]
    trees: object
    scale: object
    base: float

    def score(self, docs: DataFrame) -> DataFrame:
        """doc (each row of ``docs`` as a struct) and toxicity, from 0 to 1; NULL texts count
        as empty."""
        given = docs.select(F.struct("*").alias("doc"))
        if self.trees is None:
            return given.withColumn("toxicity", F.lit(self.base))
        scored = self.scale.transform(_margins(self.trees, given.withColumn("features", _features(F.col("doc.text"), self.terms))))
        return scored.select("doc", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "toxicity")).alias("toxicity"))


def _margins(trees, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("margin", F.get(vector_to_array("probability"), F.lit(1)))


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on up to ``sample_rows`` labelled documents, chosen by a hash of their ids.

    ``docs`` has doc_id and text; ``labels`` has doc_id and toxic (1 or 0, NULL ignored).
    A quarter of the sample is kept from the trees to calibrate them.  If only one class is
    labelled, in the sample or in what is left for the trees, or no row for calibrating, every
    text scores the share of toxic ones; without labels, 0.
    """
    work = Workspace(spark, "toxicity")
    labels = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = work.store(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id"))
    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    apart = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    parts = {(r["apart"], r["toxic"]) for r in rows.select(apart.alias("apart"), "toxic").distinct().collect()}
    if not {(False, 0), (False, 1)} <= parts or not any(kept for kept, _ in parts):
        return ToxicityModel({}, None, None, float(share))
    terms = learn_lexicon(work, rows.where(~apart))
    described = work.store(rows.select("doc_id", apart.alias("apart"), F.col("toxic").cast("double").alias("toxic"), _features(F.col("text"), terms).alias("features")).coalesce(4))
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, maxBins=64, seed=1).fit(described.where("NOT apart"))
    scale = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="toxicity").fit(_margins(trees, described.where("apart")))
    return ToxicityModel(terms, trees, scale, share)


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, columns unchanged."""
    return fit_toxicity(spark, docs, labels).score(docs).where(F.col("toxicity") < limit).select("doc.*")
