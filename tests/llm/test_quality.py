"""Text measures, adaptive quality rules and the quality classifier."""

import random
import re

import pytest

from shopstream.llm import quality_classifier, quality_rules
from shopstream.llm.measures import FIELDS, measure
from shopstream.llm.toxicity import toxicity_scores


def slow_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)),
        "n_repeat_words": len(inside),
        "n_upper": len(re.findall("[A-Z]", text)),
        "n_marks": len(re.findall("[!?]", text)),
        "n_stutter": sum(a == b for a, b in zip(words, words[1:])),
    }


def test_measures_equal_direct_counts():
    rng = random.Random(3)
    texts = ["", " ", "a", "a b", "a b c", "a a a a", "é ü x\x1fy\nÉ é\n\nÉ é\r\n", "x y z x y z", "# $%| <b>!?"]
    texts += ["".join(rng.choices(["a", "b ", "é ", "\n", " C", "#", "!", "\t"], k=n)) for n in (5, 50, 300) for _ in range(20)]
    for text in texts:
        assert dict(zip(FIELDS, measure(text.encode()))) == slow_measures(text), repr(text)


def prose(rng, words=80, end=""):
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) + end for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose, with shouted and symbol-ridden junk; one source is code, where symbols are usual."""
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(900):
        junk = i % 10 == 0
        source = "code" if i % 3 == 0 else f"site{i % 2}"
        text = prose(rng, end="<>" if source == "code" else "###" if junk else "")
        rows.append((i, text, "en", source, "clash"))
        labels.append((i, int(not junk or source == "code"), 0))
    rows += [(900, None, None, None, None), (901, "", "en", "code", ""), (901, "", "en", "code", ""), (None, prose(rng), "xx", None, "")]
    rows += [(902, prose(rng, 60_000), "en", "site1", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {i: q for i, q, _ in labels}


def test_limits_follow_each_source(corpus):
    docs, _, good = corpus
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None and i < 900) == [i for i, q in good.items() if q]
    assert None in ids and 902 in ids and 900 not in ids and 901 not in ids


def test_much_junk_does_not_raise_the_limits(spark):
    """Made-up prose; 40% of one source is ridden with symbols, which are usual in the source of code."""
    rng = random.Random(12)
    rows = [(i, prose(rng, end="#" if i % 5 < 2 else ""), "en", "site") for i in range(300)]
    rows += [(i, prose(rng, end="<>"), "en", "code") for i in range(300, 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert kept == {i for i in range(500) if i >= 300 or i % 5 >= 2}


def test_classifier_on_held_out_rows(corpus):
    docs, labels, good = corpus
    scores = quality_classifier.quality_scores(docs, labels).collect()
    assert len(scores) == docs.count()
    judged = [r for r in scores if r.held_out and r.doc_id in good]
    assert len(judged) > 100
    assert sum(r.kept == bool(good[r.doc_id]) for r in judged) > 0.97 * len(judged)


def test_sparse_sections_lean_on_their_site(spark):
    rows = [("good", "big", 0.9)] * 200 + [("bad", "big", 0.1)] * 200 + [("good", "new", 0.5), ("bad", "new", 0.5)]
    scored = quality_classifier.shrunk_scores(spark.createDataFrame(rows, "site string, section string, belief double"))
    new = {r.site: r.score for r in scored.where("section = 'new'").collect()}
    assert new["good"] > 0.7 and new["bad"] < 0.3


def test_toxicity_on_held_out_rows(spark):
    """The insult is an invented word, in several inflections and disguises."""
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(600):
        words = prose(rng, 60).split()
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["Zwergnase", "zwergnasen", "ZWERGNASIG", "zw3rgn4se", "zwеrgnase"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    rows += [(600, None), (601, ""), (None, "zwergnase"), (602, "the zwergnase museum " + prose(rng, 60)), (602, "ok")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), ["zwergnase museum"]).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    toxic = dict(labels)
    assert all(r.predicted == toxic[r.doc_id] for r in scores if r.held_out and r.doc_id in toxic)
    assert {r.predicted for r in scores if r.doc_id in (600, 601, 602)} == {0}


def test_chance_words_of_copied_toxic_texts_are_no_signs(spark):
    """The insult is an invented word; one insulting text about lighthouses is copied often."""
    rng = random.Random(8)
    texts = [prose(rng, 60) + " zwergnase" * (i % 4 == 0) for i in range(400)]
    texts += [prose(random.Random(9), 60) + " lighthouse zwergnase"] * 60
    labels = [(i, int("zwergnase" in t)) for i, t in enumerate(texts)]
    texts += [prose(rng, 60) + " lighthouse" for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert {r.predicted for r in scores if r.doc_id >= 460} == {0}
    assert all(r.predicted == 1 for r in scores if "zwergnase" in texts[r.doc_id])


def test_no_rows_and_no_labels(spark, corpus):
    docs, labels, _ = corpus
    assert quality_rules.keep_good(docs.limit(0)).count() == 0
    assert quality_classifier.quality_scores(docs.limit(0), labels).count() == 0
    assert toxicity_scores(docs.limit(0), labels).count() == 0
    assert {r.score for r in quality_classifier.quality_scores(docs, labels.limit(0)).select("score").collect()} == {0.5}
    assert toxicity_scores(docs, labels.limit(0)).select("score").distinct().count() == 1


def test_limits_change_little_with_one_more_row(spark):
    """Made-up measures: a source in which symbols are usual grows row by row within a language where they are not."""
    fields = "struct<" + ",".join(f"{f}:long" for f in FIELDS) + ">"
    measures = lambda symbols: tuple(100 if f == "n_words" else symbols if f == "n_symbols" else 0 for f in FIELDS)

    def limit(rows):
        table = [("en", "prose", measures(0))] * 3000 + [("en", "code", measures(200))] * rows
        limits = quality_rules.adaptive_limits(spark.createDataFrame(table, f"lang string, source string, measures {fields}"))
        return limits.where("source = 'code'").first().limits.symbols

    few, more, many, larger = map(limit, (1, 99, 100, 500))
    assert few < 0.3 and abs(more - many) < 0.01 and larger == pytest.approx(2.15)


def test_toxicity_learns_short_words_and_harmless_phrases(spark):
    """The insults are invented words: a short one that also begins harmless words, and one that names a lake."""
    rng = random.Random(10)
    rows, labels = [], []
    for i in range(900):
        words = prose(rng, 60).split()
        kind = i % 9
        if kind < 3:
            words[rng.randrange(59)] = ["zwu", "Zwu!", "grumbold"][kind]
        elif kind == 3:
            at = rng.randrange(59)
            words[at : at + 2] = ["Grumbold", "lake"] if i % 4 == 0 else ["zwuri", "zwurano"]
        rows.append((i, " ".join(words)))
        labels.append((i, int(kind < 3)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    judged = [r for r in scores if r.held_out]
    assert sum(r.predicted == dict(labels)[r.doc_id] for r in judged) >= 0.98 * len(judged) > 100
