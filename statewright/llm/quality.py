"""A text-quality classifier learnt from good examples and unlabelled text only.

Trusted good documents are positives; everything else is unlabelled and may be good or bad.
With the share of good documents in the corpus (the class prior) the risk of calling bad
text good can be written as the unlabelled risk minus the positives' part in it.  That
estimate can fall below zero when the model overfits, so it is held at zero or more.

The model adds one weight for each interval of each surface feature, so it can treat both
ends of a feature as bad and stays readable.  Documents whose features lie in the same
intervals are alike to it, so they are counted once with Spark, and every step of the fit adds
up over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from statewright.llm.shapes import NAMES, surface
from statewright.llm.tables import Workspace

INTERVALS = 12


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([surface(t or "", (t or "").split()) for t in texts], dtype=np.float64).reshape(len(texts), -1)


@F.pandas_udf(ArrayType(FloatType()))
def _surface_column(texts: pd.Series) -> pd.Series:
    return pd.Series(list(_features(texts).astype(np.float32)))


@dataclass
class QualityModel:
    cuts: np.ndarray  # features x intervals-1
    weights: np.ndarray  # features x intervals
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.bias)
        for k, (cuts, weights) in enumerate(zip(self.cuts, self.weights)):
            total += weights[np.searchsorted(cuts, features[:, k], side="left")]
        return total

    def score(self, text: Column) -> Column:
        """The probability that a text is good; NULL counts as empty."""
        model = self

        @F.pandas_udf(DoubleType())
        def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield pd.Series(1 / (1 + np.exp(-model.margins(_features(batch)))))

        return scored(text)


def _one_hot(patterns: np.ndarray) -> np.ndarray:
    """A row of zeros and ones for each pattern of interval numbers, with a last one for the bias."""
    n, k = patterns.shape
    rows = np.zeros((n, k * INTERVALS + 1))
    rows[np.arange(n)[:, None], patterns + INTERVALS * np.arange(k)] = 1
    rows[:, -1] = 1
    return rows


def _patterns(cuts: np.ndarray):
    """A column of features as one byte for each feature: the number of its interval."""

    @F.pandas_udf("binary")
    def numbered(features: pd.Series) -> pd.Series:
        values = np.array(features.to_list(), np.float64).reshape(len(features), len(cuts))
        found = np.column_stack([np.searchsorted(c, values[:, k], side="left") for k, c in enumerate(cuts)]).astype(np.uint8)
        return pd.Series([row.tobytes() for row in found])

    return numbered


def _sums(patterns: DataFrame, weights: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Over all rows: the loss of calling the unlabelled bad and of calling the positives bad,
    and the slope and curvature of the first."""
    d = len(weights)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 + d + d * d)
        for batch in batches:
            x = _one_hot(np.frombuffer(b"".join(batch["pattern"]), np.uint8).reshape(len(batch), -1).astype(np.int64))
            n, margin = batch["n"].to_numpy(np.float64), x @ weights
            loss, good = np.logaddexp(0, margin), 1 / (1 + np.exp(-margin))
            curve = (x * (n * good * (1 - good))[:, None]).T @ x
            total += np.concatenate([[n @ loss, batch["positive"].to_numpy(np.float64) @ loss], (n * good) @ x, curve.ravel()])
        yield pd.DataFrame({"at": range(len(total)), "total": total})

    parts = patterns.mapInPandas(add, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros(2 + d + d * d)
    total[parts["at"]] = parts["total"]
    return total[0], total[1], total[2 : 2 + d], total[2 + d :].reshape(d, d)


def fit_nonnegative_risk(patterns: DataFrame, cuts: np.ndarray, prior: float, steps: int = 25, decay: float = 2e-4) -> QualityModel:
    """Minimise prior * risk(positives as good) + max(0, risk(unlabelled as bad) - prior *
    risk(positives as bad)) with the logistic loss.

    ``patterns`` has pattern, n (unlabelled documents with it) and positive (trusted ones).
    With this loss the positives' two risks differ by their mean margin only, so the sum is
    convex and Newton steps reach its least value.  A step that would take the part under
    the max below zero is halved until it does not."""
    d = len(cuts) * INTERVALS + 1

    def mean_positive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(d)
        for batch in batches:
            found = np.frombuffer(b"".join(batch["pattern"]), np.uint8).reshape(len(batch), -1).astype(np.int64)
            total += batch["positive"].to_numpy(np.float64) @ _one_hot(found)
        yield pd.DataFrame({"at": range(d), "total": total})

    parts = patterns.mapInPandas(mean_positive, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    towards = np.zeros(d)
    towards[parts["at"]] = parts["total"]
    n_positive, n = towards[-1], patterns.agg(F.sum("n")).first()[0]
    towards = prior * towards / n_positive
    held = np.append(np.full(d - 1, decay), 1e-9)  # the bias is free

    def risk(w: np.ndarray, sums: tuple) -> tuple[float, float]:
        return sums[0] / n - towards @ w + held @ w**2 / 2, sums[0] / n - prior * sums[1] / n_positive

    w = np.append(np.zeros(d - 1), np.log(prior / (1 - prior)))
    sums = _sums(patterns, w)
    for _ in range(steps):
        slope = sums[2] / n - towards + held * w
        step = -np.linalg.solve(sums[3] / n + np.diag(held), slope)
        if -slope @ step < 1e-7:
            break
        now = risk(w, sums)[0]
        for _ in range(12):
            after = _sums(patterns, w + step)
            value, as_bad = risk(w + step, after)
            if value <= now and as_bad >= 0:
                break
            step = step / 2
        else:
            break
        w, sums = w + step, after
    return QualityModel(cuts, w[:-1].reshape(len(cuts), -1), float(w[-1]))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all documents labelled good and on all of ``docs`` as unlabelled ones.

    ``docs`` has doc_id and text; ``labels`` has doc_id and quality (1 good, 0 bad, NULL
    ignored).  Bad labels serve only to estimate the class prior.  Rows count as often as they
    occur.  Without good examples every text scores the prior, 0.5 if there are no labels at all.
    """
    counts = labels.agg(F.sum("quality"), F.count("quality")).first()
    prior = ((counts[0] or 0) + 1) / ((counts[1] or 0) + 2)
    work = Workspace(docs.sparkSession, "quality")
    good = labels.where("quality = 1").select("doc_id").distinct().withColumn("trusted", F.lit(1))
    described = work.store(docs.select("doc_id", _surface_column("text").alias("features")))
    rows = described.join(good, "doc_id", "left")
    shares = [k / INTERVALS for k in range(1, INTERVALS - 3)] + [0.9, 0.95, 0.98]  # finer in the upper tail, where rare kinds of bad text lie
    found = described.agg(*[F.percentile_approx(F.get("features", F.lit(k)), shares, 10_000) for k in range(len(NAMES))]).first()
    if not rows.agg(F.count("trusted")).first()[0]:
        return QualityModel(np.zeros((0, 0)), np.zeros((0, 0)), float(np.log(prior / (1 - prior))))
    cuts = np.array([list(f) for f in found], dtype=np.float64)
    alike = rows.select(_patterns(cuts)("features").alias("pattern"), "trusted").groupBy("pattern")
    return fit_nonnegative_risk(work.store(alike.agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("positive"))), cuts, prior)
