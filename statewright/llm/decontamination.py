"""Finding and removing benchmark passages in training documents.

The benchmark's windows of ten words become a hash set that is broadcast to all tasks.
Every document streams its own windows past the set, and a window whose hash is found is
then compared word by word.  No document window is shuffled; only real hits are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statewright.llm.tables import lower_ascii

WINDOW_WORDS = 10
#: Benchmarks with more words than this are joined by a shuffle and not broadcast.
BROADCAST_WORDS = 5_000_000
#: Words of a text whose windows are formed together.
PIECE_WORDS = 4096
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of letters, digits and all non-ASCII characters, with A to Z in lower case."""
    return F.array_remove(F.split(lower_ascii(text), SEPARATORS), "")


def _key(words: list[Column]) -> Column:
    return F.xxhash64(*words)


def _benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows: key, length, words and the items that hold them."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(size))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = items.select(
        "item_id", length.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window")
    )
    at = [F.get("window", F.lit(i)) for i in range(size)]
    return windows.groupBy("length", "window").agg(F.collect_set("item_id").alias("items")).withColumn("key", _key(at))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, broadcast_words: int = BROADCAST_WORDS) -> DataFrame:
    """One row per document with hits: doc_id, mark (hash of the text), spans (sorted
    array of first word and length) and items."""
    windows = _benchmark_windows(benchmark, size)
    found = windows.groupBy("length").count().collect()  # at most `size` rows
    lengths = sorted(r["length"] for r in found) or [size]
    if sum(r["count"] for r in found) * size <= broadcast_words:
        windows = F.broadcast(windows)
    # Long texts are cut first, so that the shifted copies of a piece's words stay small.  A
    # piece also has the words in which its last windows end.
    words = F.col("words")
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(PIECE_WORDS))
    pieces = docs.select("doc_id", F.xxhash64("text").alias("mark"), words_of(F.col("text")).alias("words")).select(
        "doc_id", "mark", F.inline(F.transform(starts, lambda s: F.struct(s.alias("from"), F.slice(words, s + 1, PIECE_WORDS + size - 1).alias("words"))))
    )
    shifted = [words] + [F.slice(words, i + 1, F.size(words)) for i in range(1, size)]
    rows = pieces.select("doc_id", "mark", "from", F.posexplode(F.arrays_zip(*[s.alias(f"w{i}") for i, s in enumerate(shifted)])).alias("at", "w"))
    w = [F.col("w").getField(f"w{i}") for i in range(size)]
    rows = rows.where(F.col("at") < PIECE_WORDS).select("doc_id", "mark", (F.col("from") + F.col("at")).alias("at"), *[x.alias(f"w{i}") for i, x in enumerate(w)])
    w = [F.col(f"w{i}") for i in range(size)]
    keys = [F.when(w[n - 1].isNotNull(), _key(w[:n])) for n in lengths]
    rows = rows.withColumn("key", keys[0] if len(keys) == 1 else F.explode(F.array(*keys)))
    same = F.slice(F.array(*w), 1, F.col("length")) == F.col("window")
    hits = rows.join(windows, "key").where(same)
    return hits.groupBy("doc_id", "mark").agg(
        F.sort_array(F.collect_set(F.struct("at", "length"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )


def _covered(spans: Column) -> Column:
    """Words inside at least one span; the spans are sorted by their first word."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))

    def add(seen: Column, span: Column) -> Column:
        end = span["at"] + span["length"]
        fresh = F.greatest(F.lit(0), end - F.greatest(seen["end"], span["at"]))
        return F.struct((seen["words"] + fresh).alias("words"), F.greatest(seen["end"], end).alias("end"))

    return F.aggregate(spans, start, add, lambda seen: seen["words"])


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document row: doc_id, n_words, n_hit (words inside any benchmark
    window), spans, items (ids of the items found) and contaminated.

    An item of fewer than ``size`` words is one window as a whole.  NULL and empty texts
    have no words and no hits, in documents and in the benchmark; an empty benchmark hits
    nothing.  Rows with repeated or NULL ids are told apart by their texts; exactly repeated
    rows get the same result.  Other columns are ignored.
    """
    hits = benchmark_hits(docs, benchmark, size)
    counts = docs.select("doc_id", F.xxhash64("text").alias("mark"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    same = counts["doc_id"].eqNullSafe(hits["doc_id"]) & (counts["mark"] == hits["mark"])
    hit = F.coalesce(_covered(F.col("spans")), F.lit(0).cast("long"))
    return counts.join(hits, same, "left").select(
        counts["doc_id"], counts["mark"], "n_words", hit.alias("n_hit"), "spans",
        F.coalesce("items", F.array().cast("array<long>")).alias("items"), (hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, columns unchanged."""
    hits = benchmark_hits(docs, benchmark).select(F.col("doc_id").alias("hit_id"), "mark")
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["hit_id"]) & (F.xxhash64(docs["text"]) == hits["mark"]), "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the words inside benchmark windows cut from their texts."""
    hits = benchmark_hits(docs, benchmark).select(F.col("doc_id").alias("hit_id"), "mark", "spans")
    joined = docs.join(hits, docs["doc_id"].eqNullSafe(hits["hit_id"]) & (F.xxhash64(docs["text"]) == hits["mark"]), "left")
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    pieces = F.regexp_extract_all(docs["text"], F.lit(rf"(?s){word}(?:(?!{word}).)*"), F.lit(0))
    lead = F.regexp_extract(docs["text"], rf"(?s)^(?:(?!{word}).)*", 0)
    left = F.filter(pieces, lambda p, i: ~F.exists(hits["spans"], lambda s: (i >= s["at"]) & (i < s["at"] + s["length"])))
    text = F.when(hits["spans"].isNull(), docs["text"]).otherwise(F.concat(lead, F.array_join(left, "")))
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
