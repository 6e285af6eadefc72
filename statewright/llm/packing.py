"""Packing documents into training sequences, several to a sequence, by vector best fit.

A sequence has three capacities: tokens, documents, and the cost of attention within
documents, which is the sum of their squared lengths.  Documents are placed from the longest
to the shortest, each into the sequence that holds it within all three capacities and is
left with the smallest weighted norm of what remains free.

Documents of one length are alike, so the placement is worked out on the number of documents
of each length, which no corpus can make longer than a sequence.  Sequences in the same state
form one run of numbers and are filled together.  Spark then numbers the documents of each
length and looks up where each number goes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.llm.tables import Workspace, ranked
from statewright.llm.token_counts import byte_letters

SEQUENCE_TOKENS = 2048
#: Words whose ids a Python worker remembers before it starts anew; bounds its memory.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 64
#: Bits left for a document's number among those of its length.
RANK_BITS = 42

#: Words of ASCII and Latin-1 letters, digits and symbols, which need no normalising but for lower case.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+").fullmatch
_PLAIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+").findall


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each kind of free room weighs in the norm."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


class WordIds(dict):
    """The token ids of a word, as little-endian unsigned 32-bit numbers.

    No token reaches across a space or line end, so a text's ids are those of its words.  Plain
    words go to the vocabulary's merges at once; the tokenizer prepares all others.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        if (ids := self.parts.get(part)) is None:
            found = self.merge("".join([self.letters[b] for b in part.encode()]))
            ids = np.array([t.id for t in found], "<u4").tobytes()
            if len(part) <= REMEMBERED_LENGTH:
                if len(self.parts) >= REMEMBERED_WORDS:
                    self.parts.clear()
                self.parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if _PLAIN(word) and not any(s in word for s in self.special):
            ids = b"".join(map(self.part, _PLAIN_PARTS(word.lower())))
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b""


def token_pieces(spark: SparkSession, text: Column, limit: int = SEQUENCE_TOKENS, end: int = 0, vocabulary: str | None = None) -> Column:
    """The pieces of a text's tokens with ``end`` after them: an array of start, length and ids_crc32.

    Only texts of more than ``limit`` tokens have more than one piece.  NULL and empty texts
    are one piece, the end alone.  ``vocabulary`` is the path of a byte-level BPE file of the
    ``tokenizers`` library with word ends, lower case and a split at white space; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"vocabulary": json.dumps(json.load(file))})
    last = np.array([end], "<u4").tobytes()

    @F.pandas_udf("array<struct<start:long,length:long,ids_crc32:long>>")
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # The broadcast value lives as long as the worker, and with it the remembered words.
        ids = shared.value.get("ids") or shared.value.setdefault("ids", WordIds(shared.value["vocabulary"]))
        for batch in texts:
            found = []
            for text in batch:
                data = ids.of_text(text) + last
                found.append([
                    {"start": at // 4, "length": (min(len(data), at + 4 * limit) - at) // 4, "ids_crc32": crc32(data[at : at + 4 * limit])}
                    for at in range(0, len(data), 4 * limit)
                ])
            yield pd.Series(found)

    return cut(text)


def plan(counts: dict[int, int], capacity: Capacity = Capacity()) -> np.ndarray:
    """Where the documents of each length go, by best fit from the longest on.

    A row (length, rank, each, sequence, offset) says that the documents of that length from
    number ``rank`` on go to the sequences from ``sequence`` on, ``each`` to a sequence, the
    first of them at ``offset``.  A row holds up to the next row of its length.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention])
    scale = np.sqrt(capacity.weights) / full
    free, bins, first = np.zeros((0, 3), np.int64), [], []  # of each run of sequences: free room, how many, first number
    used, rows = 0, []
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length])
        if (need > full).any():
            raise ValueError(f"a document of {length} tokens exceeds what a sequence holds")
        rank, left = 0, counts[length]
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                run = fits[np.argmin((((free[fits] - need) * scale) ** 2).sum(axis=1))]
            else:
                run, fresh = len(bins), max(1, left // int((full // need).min()))
                free = np.vstack([free, full])
                bins.append(fresh)
                first.append(used)
                used += fresh
            each = min(left, int((free[run] // need).min()))
            filled = min(bins[run], left // each)
            if filled < bins[run]:  # the rest of the run stays as it is
                free = np.vstack([free, free[run]])
                bins.append(bins[run] - filled)
                first.append(first[run] + filled)
                bins[run] = filled
            rows.append((length, rank, each, first[run], capacity.tokens - free[run][0]))
            free[run] = free[run] - each * need
            rank, left = rank + each * filled, left - each * filled
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(spark: SparkSession, pieces: DataFrame, capacity: Capacity = Capacity(), order: tuple[str, ...] = ()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, by their long column ``length`` (1 or more).

    Pieces of one length are taken in ``order``.  Sequences have no gaps.  A piece that no
    empty sequence could hold is an error.
    """
    work = Workspace(spark, "packing")
    pieces = work.store(pieces)
    counts = dict(tuple(r) for r in pieces.groupBy("length").count().collect())  # one row for each length up to the capacity
    rows = plan(counts, capacity)
    starts = (rows[:, 0] << RANK_BITS) + rows[:, 1]

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        _, begin, each, sequence, offset = rows[np.searchsorted(starts, (length << RANK_BITS) + rank, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (rank - begin) // each, "offset": offset + (rank - begin) % each * length})

    placed = ranked(work, pieces, "length", *order).withColumn("_place", place("length", "rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
