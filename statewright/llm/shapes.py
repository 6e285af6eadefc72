"""Dense features of a text's surface: how its tokens look and repeat, not what they say."""

from __future__ import annotations

import math
import re
import zlib

import numpy as np

ALL_CAPS, SYMBOL_RUN, BARE_SYMBOLS, OBFUSCATED = 1, 2, 4, 8
NAMES = (
    "log_tokens", "token_length", "all_caps", "symbol_runs", "bare_symbols", "obfuscated",
    "punctuation", "repeated_tokens", "distinct_tokens", "repeated_lines",
)
_RUN = re.compile(r"[^\w\s]{2,}")
#: Letters with a digit or masking symbol between them, as in b4d or b*d (examples made up).
_MASKED = re.compile(r"[^\W\d_][0-9@$*#]+[^\W\d_]")
#: Tokens whose look a worker remembers before it starts anew; bounds its memory.
REMEMBERED = 500_000


#: A token's code: flags, number of punctuation characters, word slot and a checksum.
SYMBOLS_AT, SLOT_AT, CHECKSUM_AT = 4, 12, 20
#: Slots over which words, without case and punctuation around them, are spread by a hash.
WORD_SLOTS = 256
#: Which flags each of the sixteen combinations has.
_HAS = np.array([[k & flag > 0 for flag in (ALL_CAPS, SYMBOL_RUN, BARE_SYMBOLS, OBFUSCATED)] for k in range(16)], np.float64)


class _Codes(dict):
    """A token's code, worked out once."""

    def __missing__(self, token: str) -> int:
        symbols = 0 if token.isalnum() else sum(not c.isalnum() for c in token)
        flags = (
            ALL_CAPS * (token.isupper() and len(token) - symbols > 1) | SYMBOL_RUN * bool(symbols > 1 and _RUN.search(token))
            | BARE_SYMBOLS * (symbols == len(token)) | OBFUSCATED * bool(not token.isalpha() and _MASKED.search(token))
        )
        slot = zlib.crc32(token.strip(".,;:!?").lower().encode("utf-8", "replace")) % WORD_SLOTS
        checksum = zlib.crc32(token.encode("utf-8", "replace"))
        code = flags | min(symbols, 255) << SYMBOLS_AT | slot << SLOT_AT | checksum << CHECKSUM_AT
        if len(self) >= REMEMBERED:
            self.clear()
        if len(token) <= 64:
            self[token] = code
        return code


_codes = _Codes()


def token_codes(tokens: list[str]) -> np.ndarray:
    return np.fromiter(map(_codes.__getitem__, tokens), np.int64, len(tokens))


def word_slots(codes: np.ndarray) -> np.ndarray:
    """How many of the tokens fall into each word slot."""
    return np.bincount(codes >> SLOT_AT & WORD_SLOTS - 1, minlength=WORD_SLOTS)


def surface(text: str, tokens: list[str], codes: np.ndarray | None = None) -> list[float]:
    """The features in the order of NAMES; an empty text has zeros."""
    n = len(tokens)
    if not n:
        return [0.0] * len(NAMES)
    codes = token_codes(tokens) if codes is None else codes
    shares = np.bincount(codes & 15, minlength=16) @ _HAS / n
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    return [
        math.log1p(n), sum(map(len, tokens)) / n, *shares.tolist(), int((codes >> SYMBOLS_AT & 255).sum()) / n,
        int(np.count_nonzero(codes[1:] == codes[:-1])) / n, len(set(tokens)) / n, 1 - len(set(lines)) / max(1, len(lines)),
    ]
