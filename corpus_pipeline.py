"""From raw documents to a weighted training corpus, in five stages.

Each stage takes the documents that the stage before it kept.  Every result is written
before the next stage starts, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statewright.llm.decontamination import drop_contaminated
from statewright.llm.exact_dedup import drop_duplicates
from statewright.llm.mixing import with_rates
from statewright.llm.near_dedup import drop_near_duplicates
from statewright.llm.queries import MIXTURE, labelled_domains
from statewright.llm.tables import Workspace, read_table
from statewright.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return drop_toxic(spark, docs, read_table(spark, folder, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_duplicates(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return drop_near_duplicates(spark, docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the rate at which to read each document to reach the mixture's token shares."""
    return with_rates(spark, docs, labelled_domains(docs, read_table(spark, folder, "labels")), MIXTURE)


STAGES = [
    ("toxicity", toxicity),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, folder))
    return docs
