"""Counts over a whole text that quality jobs judge by, taken in one pass over its words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_stutter")

_SPACES = b" \t\n\v\f\r"
_LATER_BYTES = bytes(range(0x80, 0xC0))  # of a UTF-8 character
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = b"!?"


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repetition(words: list[bytes]) -> tuple[int, int]:
    """Words inside a three-word window found at least twice, and words that equal the one before."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    stutter = int((ids[1:] == ids[:-1]).sum())
    windows = len(words) - 2
    if windows < 2:
        return 0, stutter
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 1 << 21:  # three such numbers no longer fit 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, found = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    repeated = found[which] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + windows] |= repeated
    return int(inside.sum()), stutter


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``FIELDS`` for one text."""
    words = text.split()
    repeated, stutter = repetition(words)
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return (
        len(words),
        len(text) - _count(text, _SPACES + _LATER_BYTES),
        _count(text, _SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        _count(text, _UPPER),
        _count(text, _MARKS),
        stutter,
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in FIELDS]))
def _measures(texts: pa.Array) -> pa.Array:
    rows = [measure(t.as_py() or b"") for t in texts.cast(pa.large_binary())]
    columns = np.array(rows, np.int64).reshape(-1, len(FIELDS))
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.T.copy()], names=list(FIELDS))


def text_measures(text: Column) -> Column:
    """Struct of ``FIELDS`` for a text column; a missing text counts as an empty one.

    ``word_chars`` counts characters inside words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, ``n_repeat_words`` the words in three-word windows found twice or
    more, ``n_upper`` the letters A to Z, ``n_marks`` the ``!`` and ``?`` and
    ``n_stutter`` the words that equal the word before them.
    """
    return _measures(text)
