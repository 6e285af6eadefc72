"""Mixing documents so that domains get given shares of the tokens.

Few documents have a domain label, and many belong to more than one domain, so a classifier
learnt from the labelled table gives each document a probability for every domain.  Each
document then gets a rate: how often it should be read.  The rates are never negative, stay
as near to one as they can, and make the expected tokens of every domain match its target.

The rates are a least-squares problem with one unknown for each document, solved by projected
gradient steps from one on.  A document's next rate follows from its own probabilities and
one number for each domain, which comes from totals that the tasks add up over all documents.
So only these numbers are kept between steps, and tasks repeat the few steps so far.  Steps go
on until the targets are met; if they cannot be, the remaining error is logged.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from statewright.llm.shapes import surface, token_codes, word_slots
from statewright.llm.tables import Workspace

logger = logging.getLogger(__name__)

#: Most labelled documents that the domain classifier is fitted on.
SAMPLE_ROWS = 8_000
#: Steps without a smaller error after which targets count as out of reach.
PATIENCE = 25


def _describe(text: str | None) -> tuple[np.ndarray, int]:
    """Shares of hashed words and surface features, and the number of tokens."""
    tokens = (text or "").split()
    codes = token_codes(tokens)
    return np.concatenate([10 * word_slots(codes) / max(1, len(tokens)), surface(text or "", tokens, codes)]), len(tokens)


@F.pandas_udf(ArrayType(DoubleType()))
def _described(texts: pd.Series) -> pd.Series:
    return pd.Series([_describe(t)[0] for t in texts], dtype="object")


def _domain_posteriors(work: Workspace, docs: DataFrame, labelled: DataFrame, domains: list[str], sample_rows: int) -> DataFrame:
    """doc_id, mark (hash of the text), n_tokens and posterior: an array in the order of
    ``domains``."""
    known = labelled.where(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1
    rows = work.store(docs.join(chosen, "doc_id").select(number.alias("label"), array_to_vector(_described("text")).alias("features")))
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60).fit(rows.coalesce(4))
    weights, bias = model.coefficientMatrix.toArray().T, model.interceptVector.toArray()

    @F.pandas_udf("n_tokens long, posterior array<double>")
    def classified(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            features, counts = zip(*map(_describe, batch)) if len(batch) else ([], [])
            if not counts:
                continue
            logits = np.array(features) @ weights + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            yield pd.DataFrame({"n_tokens": counts, "posterior": list(odds / odds.sum(axis=1, keepdims=True))})

    return docs.select("doc_id", F.xxhash64("text").alias("mark"), classified("text").alias("c")).select("doc_id", "mark", "c.*")


def _walk(posterior: np.ndarray, path: list[tuple[np.ndarray, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Each document's rate after the steps so far, and the point ahead of it from which the
    next step starts."""
    rate = ahead = np.ones(len(posterior))
    for pull, momentum in path:
        moved = np.maximum(0, ahead + posterior @ pull)
        rate, ahead = moved, moved + momentum * (moved - rate)
    return rate, ahead


def _expected(rows: DataFrame, path: list[tuple[np.ndarray, float]], domains: int) -> tuple[np.ndarray, np.ndarray]:
    """The domains' expected tokens at the documents' rates, and at the points ahead."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 * domains)
        for batch in batches:
            if len(batch):
                p, n = np.array(batch["posterior"].to_list()), batch["n_tokens"].to_numpy(np.float64)
                total += np.concatenate([(n * at) @ p for at in _walk(p, path)])
        yield pd.DataFrame({"at": range(len(total)), "total": total})

    parts = rows.select("n_tokens", "posterior").mapInPandas(add, "at long, total double")
    sums = {r["at"]: r["total"] for r in parts.groupBy("at").agg(F.sum("total").alias("total")).collect()}
    total = np.array([sums.get(i, 0.0) for i in range(2 * domains)])
    return total[:domains], total[domains:]


def _balance(rows: DataFrame, wanted: np.ndarray, tolerance: float) -> list[tuple[np.ndarray, float]]:
    """The steps that bring the domains' token shares to ``wanted``.

    Each step moves every rate down the slope of the squared errors, which are weighted by
    the domains' tokens so that a full step never overshoots, and then up to zero if it fell
    below.  Momentum speeds the steps up and starts anew when the error grows."""
    path: list[tuple[np.ndarray, float]] = []
    start = _expected(rows, path, len(wanted))[0]
    tokens = start.sum()
    if not tokens:
        return path
    best, reached, last, pace = np.inf, 0, np.inf, 1.0
    while True:
        at_rates, ahead = (total / tokens for total in _expected(rows, path, len(wanted)))
        error = np.abs(at_rates - wanted).max()
        if error < 0.99 * best:
            best, reached = error, len(path)
        if best < tolerance or len(path) - reached >= PATIENCE:
            if best >= tolerance:
                logger.warning("token shares stay up to %.4f away from their targets", best)
            return path[:reached]
        pace = 1.0 if error > last else pace
        last, following = error, (1 + np.sqrt(1 + 4 * pace**2)) / 2
        path.append(((wanted - ahead) * tokens / np.maximum(start, 1e-9 * tokens), (pace - 1) / following))
        pace = following


def mixing_rates(
    spark: SparkSession, docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
    sample_rows: int = SAMPLE_ROWS, tolerance: float = 1e-3,
) -> DataFrame:
    """One row per distinct document (id and text): doc_id, mark (hash of the text),
    n_tokens, posterior (by domain, in alphabetical order) and rate.

    ``labelled`` has doc_id and domain; rows with NULL or with a domain without a target are
    ignored.  ``targets`` gives each domain's share of the tokens; domains that no document
    is labelled with are left out and the other shares scaled up.  The total of tokens stays
    as it is.  With fewer than two domains all rates are one.  NULL texts count as empty.
    """
    work = Workspace(spark, "mixing")
    docs = docs.select("doc_id", "text")
    found = labelled.join(docs.select("doc_id"), "doc_id", "left_semi").where(F.col("domain").isin(*targets)).select("domain").distinct()
    domains = sorted(r["domain"] for r in found.collect())  # at most as many as targets
    if len(domains) < 2:
        size = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != ""))
        return docs.select("doc_id", F.xxhash64("text").alias("mark"), size.cast("long").alias("n_tokens"), F.array(*[F.lit(1.0) for _ in domains]).cast("array<double>").alias("posterior"), F.lit(1.0).alias("rate")).distinct()
    rows = work.store(_domain_posteriors(work, docs, labelled, domains, sample_rows))
    wanted = np.array([targets[d] for d in domains]) / sum(targets[d] for d in domains)
    path = _balance(rows, wanted, tolerance)

    @F.pandas_udf(DoubleType())
    def rate(posterior: pd.Series) -> pd.Series:
        return pd.Series(_walk(np.array(posterior.to_list()).reshape(len(posterior), len(wanted)), path)[0])

    return rows.dropDuplicates(["doc_id", "mark"]).withColumn("rate", rate("posterior"))


def with_rates(spark: SparkSession, docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The documents that are to be read at all, with a column rate."""
    rates = mixing_rates(spark, docs, labelled, targets).select(F.col("doc_id").alias("rated_id"), "mark", F.col("rate").alias("new_rate"))
    same = docs["doc_id"].eqNullSafe(rates["rated_id"]) & (F.xxhash64(docs["text"]) == rates["mark"])
    return docs.join(rates, same).where(rates["new_rate"] > 0).select(*[docs[c] for c in docs.columns if c != "rate"], rates["new_rate"].alias("rate"))
