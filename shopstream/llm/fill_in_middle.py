"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix, which are put in another order with
a marker before each.  The cuts fall between units: characters, or whatever a
pattern matches, such as words.  An indexable skip list over the units finds the
character at which a unit begins: every entry of a lane knows how many units and
how many characters it passes over, and the express lanes pass over many at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: Entries of a lane that one entry of the lane above passes over.
_STEP = 32


class SkipList:
    """Lanes over units of the given widths in characters; the first lane has an entry for each unit."""

    def __init__(self, widths: np.ndarray) -> None:
        self.lanes = [(np.ones(len(widths), np.uint8), widths)]
        while len(self.lanes[-1][0]) > _STEP:
            starts = np.arange(0, len(self.lanes[-1][0]), _STEP)
            self.lanes.append(tuple(np.add.reduceat(width, starts, dtype=np.int64) for width in self.lanes[-1]))

    def characters_before(self, rank: int) -> int:
        """Characters in the first ``rank`` units."""
        characters = at = 0
        for units, widths in reversed(self.lanes):
            at *= _STEP
            while at < len(units) and units[at] <= rank:
                rank -= int(units[at])
                characters += int(widths[at])
                at += 1
        return characters


def unit_widths(text: str, unit: str | None = None) -> np.ndarray:
    """Characters in each unit of a text: 1 each, or up to the end of each match of the pattern ``unit``.

    What no match covers belongs to the unit after it, at the end to the last one.
    """
    if unit is None:
        return np.ones(len(text), np.uint8)
    ends = np.unique([0, *(m.end() for m in re.finditer(unit, text))])
    if len(ends) > 1:
        ends[-1] = len(text)
    return np.diff(ends)


def rearrange(text: str, key: str, unit: str | None = None, plain: int = 10, spm: int = 20) -> tuple[str, int | None, int | None, str]:
    """Form, characters in prefix and middle, and the new text; ``key`` decides on cuts and form.

    ``plain`` percent of the texts stay as they are, and so do texts without
    units and texts that contain a marker.  Of the others, ``spm`` percent have
    their suffix first.
    """
    digits = sha256(key.encode()).hexdigest()
    first, second, stays, order = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    if stays % 100 >= 100 - plain or any(m in text for m in MARKERS):
        return "plain", None, None, text
    widths = unit_widths(text, unit)
    if not len(widths):
        return "plain", None, None, text
    units = SkipList(widths)
    start, end = sorted(units.characters_before(h % (len(widths) + 1)) for h in (first, second))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < spm:
        return "spm", start, end - start, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return "psm", start, end - start, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str | None = None, plain: int = 10, spm: int = 20) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) with its text rearranged.

    Columns: ``doc_id``; ``n``, characters of the text; ``form``: ``plain``,
    ``psm`` or ``spm``; ``prefix_chars`` and ``middle_chars``, NULL if plain;
    ``output``, the new text.  Seed and doc_id decide on the cuts, so repeated
    rows are cut alike and reruns agree.  A missing text counts as an empty one,
    a missing doc_id as an empty id; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = ["" if i is None else i for i in batch.column("doc_id").to_pylist()]
            rows = [rearrange(t, f"{seed}:{i}", unit, plain, spm) for t, i in zip(texts, ids)]
            form, prefix, middle, output = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array(form, pa.string()),
                    pa.array(prefix, pa.int64()),
                    pa.array(middle, pa.int64()),
                    pa.array(output, pa.string()),
                ],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(MARKERS), -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = {f: F.concat(*[parts[i] for i in places]) for f, places in order.items()}
    return F.when(form == "psm", text["psm"]).when(form == "spm", text["spm"]).otherwise(output)
