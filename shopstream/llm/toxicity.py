"""Toxicity of texts by a weighted lexicon.

The lexicon holds beginnings of words and learns its weights from labelled
documents, so inflected forms count without being listed.  Texts are folded
first: letters of other scripts that look Latin, and digits or signs that stand
in for letters, become the letters they imitate.  One Aho-Corasick automaton
finds all entries in a single pass over the whole text; harmless phrases, learned
from clean documents, shield the words inside them.  The weights found are set
against the text's length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import logistic
from shopstream.llm.near_duplicates import near_duplicate_groups
from shopstream.llm.shared import held_out, labelled_sample

#: Labelled documents to learn from, at most.
MOST_LABELLED = 30_000

# Characters and the Latin letters they imitate: Cyrillic, Greek, digits and signs.
_LOOKS = "аеорсухіѕјкмтвнԁɡ" + "αορνικτυχε" + "0134578@$"
_LIKE = "aeopcyxisjkmtbhdg" + "aopviktuxe" + "oieastbas"
_FOLD = str.maketrans(_LOOKS, _LIKE, "­​‌‍⁠﻿")
_FOLD |= {0xFF41 + i: chr(97 + i) for i in range(26)}  # full-width letters
_LETTERS = re.compile(r"[^\W\d_]+")
_PAIRS = re.compile(r"\b(?=([^\W\d_]+) ([^\W\d_]+)\b)")
#: Letters of a word beginning.  Shorter words are entries as a whole.
_STEM = range(4, 11)


def fold(text: str) -> str:
    """Lower case, with imitated letters restored and invisible characters removed."""
    return text.lower().translate(_FOLD)


def _entries(word: str) -> list[str]:
    """Entries that would match a folded word."""
    return [word[:n] for n in _STEM if len(word) >= n] if len(word) >= _STEM.start else [word] * (len(word) > 1)


def _stems(text: str) -> set[str]:
    return {entry for word in set(_LETTERS.findall(fold(text))) for entry in _entries(word)}


def _count_documents(sample: DataFrame, label: str, features: Callable[[str], set[str]]) -> DataFrame:
    """Clean and toxic documents of ``sample`` that have each feature: ``feature``, ``clean``, ``toxic``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column(label).to_pylist()):
                seen[toxic >= 0.5].update(features(text or ""))
        found = list(seen[0] | seen[1])
        for at in range(0, len(found), 50_000):
            part = found[at : at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array([s[x] for x in part], pa.int64()) for s in seen)], names=["feature", "clean", "toxic"])

    return (
        sample.select("text", label)
        .mapInArrow(count, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )


def learn_lexicon(sample: DataFrame, label: str = "toxic") -> dict[str, float]:
    """Word beginnings that speak for toxic documents, with their weights (log odds).

    Rare beginnings are drawn towards the usual odds, so a few chance meetings
    do not make an entry.
    """

    totals = sample.agg(F.sum(label), F.count("*")).first()
    toxic, rows = totals[0] or 0.0, totals[1]
    if not 0 < toxic < rows:
        return {}
    drawn, odds = 10.0, toxic / (rows - toxic)
    weight = F.log((F.col("toxic") + drawn * toxic / rows) / (F.col("clean") + drawn * (1 - toxic / rows)) / odds)
    found = (
        _count_documents(sample, label, _stems)
        .where("toxic >= 5")
        .withColumn("weight", weight)
        .where("weight >= 1.2")
        .collect()  # no more than the words of the sample
    )
    counts = {r.feature: (r.clean, r.toxic) for r in found}
    longer = (s for s in counts if len(s) > _STEM.start)
    covered = {s[:-1] for s in longer if counts.get(s[:-1]) == counts[s]}  # the longer one says more
    return {r.feature: r.weight for r in found if r.feature not in covered}


def learn_harmless(sample: DataFrame, lexicon: dict[str, float], label: str = "toxic") -> list[str]:
    """Pairs of words with an entry of ``lexicon`` that several clean documents have and next to no toxic one."""

    def pairs(text: str) -> set[str]:
        listed = lambda word: any(entry in lexicon for entry in _entries(word))
        return {f"{a} {b}" for a, b in set(_PAIRS.findall(fold(text))) if listed(a) or listed(b)}

    if not lexicon:
        return []
    return [r.feature for r in _count_documents(sample, label, pairs).where("clean >= 5 and 20 * toxic <= clean").collect()]


def _matcher(lexicon: dict[str, float], harmless: Iterable[str]) -> Callable[[str], tuple[float, float, float]]:
    """Signs of a text: any entry, their weight, and their weight for its length."""
    automaton = ahocorasick.Automaton()
    for entry, weight in (*lexicon.items(), *((fold(p), None) for p in harmless)):
        automaton.add_word(entry, (len(entry), weight))
    automaton.make_automaton()

    def signs(text: str) -> tuple[float, float, float]:
        folded = fold(text)
        if not lexicon or not folded:
            return 0.0, 0.0, 0.0
        words: dict[int, float] = {}
        shielded: list[tuple[int, int]] = []
        for last, (length, weight) in automaton.iter(folded):
            start = last + 1 - length
            if start and folded[start - 1].isalpha():
                continue
            if length < _STEM.start and folded[last + 1 : last + 2].isalpha():
                continue
            if weight is None:
                shielded.append((start, last))
            else:
                words[start] = weight  # the longest entry at a place comes last
        for a, b in shielded:
            for start in [s for s in words if a <= s <= b]:
                del words[start]
        total = sum(words.values())
        return float(bool(words)), float(np.log1p(total)), float(np.log1p(100 * total / (folded.count(" ") + 10)))

    return signs


def toxicity_scores(docs: DataFrame, labels: DataFrame, harmless: Iterable[str] = ()) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``harmless`` adds phrases in which a listed word does no harm to the learned
    ones.  Labels of held-out rows are never used, nor any other column than the text.
    Missing and empty texts get the score of a text without entries.  Without
    labels of both kinds the lexicon is empty and all texts score alike.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", MOST_LABELLED)
    # Copies of one text would make its chance words look like signs of its label.
    # The ids to keep are as few as the sample, so its texts need not be shuffled.
    kept = near_duplicate_groups(sample).select(F.col("component_id").alias("doc_id")).distinct()
    different = sample.join(F.broadcast(kept), "doc_id", "left_semi")
    lexicon = learn_lexicon(different)
    harmless = (*harmless, *learn_harmless(different, lexicon))

    def scan(columns: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            signs = _matcher(lexicon, harmless)
            for batch in batches:
                found = np.array([signs(t.as_py() or "") for t in batch.column("text")], float).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *(pa.array(c) for c in found.T.copy())], names=[*columns, "any", "weight", "density"])

        return run

    signs = "any double, weight double, density double"
    rows = np.array(sample.select("toxic", "text").mapInArrow(scan(["toxic"]), f"toxic double, {signs}").collect(), float).reshape(-1, 4)
    weights = logistic.fit(rows[:, 1:], rows[:, 0]).tolist()
    log_odds = sum((w * F.col(c) for w, c in zip(weights, ("any", "weight", "density"))), F.lit(weights[-1]))
    return (
        docs.select("doc_id", "text")
        .mapInArrow(scan(["doc_id"]), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {signs}")
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), (1 / (1 + F.exp(-log_odds))).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
