import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm.fill_in_middle import SkipList, fill_in_middle, rearrange, restored, unit_widths

# Made-up texts: missing, empty, one character, markers, letters of several bytes, and a long one.
TEXTS = [None, "", "x", "with <S> inside", "<P", "a<", "S>b", "žluťoučký kůň 🐎\n\nend", "word " * 40_000]


def test_skip_list_finds_every_rank():
    widths = np.random.default_rng(1).integers(1, 9, 5000)
    before = np.concatenate([[0], np.cumsum(widths)])
    found = SkipList(widths)
    assert [found.characters_before(r) for r in range(5001)] == before.tolist()
    assert SkipList(np.ones(0, np.uint8)).characters_before(0) == 0


def test_units_cover_the_text():
    text = "  one two,three  "
    assert unit_widths(text, r"\w+").tolist() == [5, 4, 8]
    assert unit_widths("...", r"\w+").tolist() == []
    assert unit_widths("añb").tolist() == [1, 1, 1]


def test_cuts_between_words():
    text = "".join(f"w{i} " for i in range(300))
    for key in "abcdefgh":
        form, prefix, middle, output = rearrange(text, key, unit=r"\S+\s*", plain=0)
        assert form in ("psm", "spm") and output.count("<M>") == 1
        assert re.fullmatch(r"(w\d+ )*", text[:prefix]) and re.fullmatch(r"(w\d+ )*", text[prefix : prefix + middle])


def test_equals_plain_python_and_restores(spark):
    rows = [(i * len(TEXTS) + j, t, "extra") for i in range(40) for j, t in enumerate(TEXTS)] + [(3, TEXTS[3], "again"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fill_in_middle(docs)
    found = made.withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    forms = set()
    for r, (doc_id, text, _) in zip(found, rows):
        text = text or ""
        h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(h[i : i + 8], 16) for i in (0, 8, 16, 24)]
        assert (r.doc_id, r.n, r.restored) == (doc_id, len(text), text)
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, text)
        else:
            a, b = sorted(x % (len(text) + 1) for x in h[:2])
            assert (r.prefix_chars, r.middle_chars) == (a, b - a)
            p, m, s = text[:a], text[a:b], text[b:]
            spm = h[3] % 100 < 20
            assert r.form == ("spm" if spm else "psm")
            assert r.output == (f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", [None, r"\w+"])
def test_empty_table(spark, unit):
    assert fill_in_middle(spark.createDataFrame([], "doc_id int, text string"), unit=unit).count() == 0
