"""The operations applied to a folder of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.llm.decontamination import contamination
from statewright.llm.exact_dedup import duplicate_groups
from statewright.llm.host_reputation import Rule, judge_urls
from statewright.llm.importance import resample
from statewright.llm.language_model import score_texts
from statewright.llm.main_text import extract_main_text
from statewright.llm.manifest import fold as fold_path
from statewright.llm.manifest import path_digest, prove, record_digest
from statewright.llm.mixing import mixing_rates
from statewright.llm.near_dedup import near_duplicates
from statewright.llm.packing import pack, token_pieces
from statewright.llm.quality import fit_quality
from statewright.llm.tables import fold, read_table
from statewright.llm.token_counts import token_count
from statewright.llm.toxicity import fit_toxicity

URL_RULES = [
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
]
CONTEXT_TOKENS = 2048
#: Shares of the tokens for good text in each language and for text of low quality.
MIXTURE = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.12, "poor": 0.02}


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page URL; a labelled page is bad if of low quality or toxic."""
    labels = read_table(spark, folder, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_urls(spark, read_table(spark, folder, "pages"), outcomes, URL_RULES)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), "contaminated"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each group that stays."""
    return duplicate_groups(spark, read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    docs = read_table(spark, folder, "documents")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(spark, F.col("text")).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text; a quarter of the ids is kept from training."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), fold(F.col("doc_id"), 4) == 2
    model = fit_quality(docs.where(~held_out), read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the ids is kept from training."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(spark, docs.where(~held_out), read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out))
    return model.score(docs.select("doc_id", held_out.alias("held_out"), "text")).select("doc.doc_id", "doc.held_out", F.col("toxicity").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents and the one of each that stays."""
    return near_duplicates(spark, read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is; a seventh of the ids is kept from training."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = score_texts(spark, read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: its language, or poor if of low quality."""
    known = labels.where("quality IS NOT NULL").select("doc_id", "quality").join(docs.select("doc_id", "lang"), "doc_id")
    return known.select("doc_id", F.when(F.col("quality") == 0, "poor").otherwise(F.col("lang")).alias("domain"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to read each document so that the domains get their shares of the tokens."""
    docs = read_table(spark, folder, "documents")
    rates = mixing_rates(spark, docs, labelled_domains(docs, read_table(spark, folder, "labels")), MIXTURE)
    return rates.select("doc_id", "n_tokens", "posterior", "rate")


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    drawn = resample(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The proof of every document in the corpus's hash tree, and whether the document passes it.

    To show that a changed row is noticed, a seventh of the rows are checked with one character
    more than they have."""
    def digest(n_chars: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.when(fold(F.col("doc_id"), 7) == 0, digest(F.col("n_chars") + 1))
    records = read_table(spark, folder, "documents").select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), changed.alias("changed"))
    proofs = prove(spark, records, "lang", ["doc_id"], "leaf", ["doc_id", "changed"])
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        fold_path(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document, or piece of a long one, stands in sequences of 2048 tokens."""
    cut = read_table(spark, folder, "documents").select("doc_id", F.posexplode(token_pieces(spark, F.col("text"), CONTEXT_TOKENS)).alias("piece", "cut"))
    return pack(spark, cut.select("doc_id", "piece", "cut.*"), order=("doc_id", "piece")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
