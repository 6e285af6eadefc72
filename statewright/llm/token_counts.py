"""Counting the tokens that a byte-pair vocabulary makes of a text, without making them.

The symbols of a word form a linked list and its adjacent pairs a heap ordered by merge
rank.  Popping the lowest rank joins two symbols and pushes the pairs that the joined
symbol forms with its neighbours.  Every merge leaves one symbol less, so a word's tokens
are its first symbols minus its merges; no token id is ever looked up.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: Words whose counts a Python worker remembers before it starts anew; bounds its memory.
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 64
#: Code points that ``regex`` takes for letters or digits, but not the tokenizer library, whose
#: tables are those of Unicode 16.
NEWER_LETTERS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF "
    "10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 "
    "16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 "
    "191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE "
    "1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 "
    "3D000-3FC3F"
)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    bytes stand for themselves, the others for the letters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def newer_letters() -> set[str]:
    ends = ([int(end, 16) for end in part.split("-")] for part in NEWER_LETTERS.split())
    return {chr(c) for first, *last in ends for c in range(first, (last or [first])[0] + 1)}


def without_letters(pattern: str, letters: set[str]) -> regex.Pattern:
    """A pattern of words in which ``letters`` count neither as letters nor as digits."""
    left_out = "".join(f"\\U{ord(c):08X}" for c in sorted(letters))
    for kind in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(kind, f"[{kind}--[{left_out}]]")
    return regex.compile(pattern, regex.VERSION1)


class _Remembered(dict):
    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, word: str) -> int:
        n = self.count(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = n
        return n


class TokenCounter:
    """Counts tokens as a byte-level BPE vocabulary with word ends and lower case does."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.word_end = model.get("end_of_word_suffix") or ""
        split = next(p for p in vocabulary["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = split["pattern"]["Regex"]
        self.words = regex.compile(self.pattern).findall
        self.newer = newer_letters()
        special = [t["content"] for t in vocabulary["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.letters = byte_letters()
        self.seen = _Remembered(self.count_word)

    def count_word(self, word: str) -> int:
        symbols = [self.letters[b] for b in word.encode("utf-8", "replace")]
        symbols[-1] += self.word_end
        last = len(symbols)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        rank = self.ranks.get
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := rank((a, b))) is not None]
        heapify(heap)
        merges = 0
        while heap:
            _, i, a, b = heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= last or symbols[j] != b:
                continue  # one of the two was merged meanwhile
            merges += 1
            symbols[i], symbols[j] = a + b, None
            after[i] = k = after[j]
            if k < last:
                before[k] = i
                if (r := rank((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (r, i, symbols[i], symbols[k]))
            if (h := before[i]) >= 0 and (r := rank((symbols[h], symbols[i]))) is not None:
                heappush(heap, (r, h, symbols[h], symbols[i]))
        return last - merges

    def count(self, text: str | None) -> int:
        """Tokens of a text; special tokens written in it count as one each."""
        if not text:
            return 0
        found = self.specials.findall(text) if self.specials else []
        parts = self.specials.split(text) if found else [text]
        total = len(found)
        for part in parts:
            words = self.words
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # no final sigma
                part = part.replace("\ua7cb", "\u0264").replace("\ua7dc", "\u019b")  # small letters since Unicode 16
                if not self.newer.isdisjoint(part):
                    words = without_letters(self.pattern, self.newer.intersection(part)).findall
            total += sum(map(self.seen.__getitem__, words(part.lower())))
        return total


def token_count(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """Tokens of ``text`` as a long; 0 for NULL, empty and blank texts.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file; by default word_bpe_49k.json in
    the folder that TOKENIZER_DIR names.  The file is read once on the driver, and its few
    megabytes of merges are broadcast.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"vocabulary": json.load(file)})

    @F.pandas_udf(LongType())
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # The broadcast value lives as long as the worker, and with it the remembered words.
        counter = shared.value.get("counter") or shared.value.setdefault("counter", TokenCounter(shared.value["vocabulary"]))
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return count(text)
