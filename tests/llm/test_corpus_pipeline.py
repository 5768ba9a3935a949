"""The stages one after another on a small table, with made-up personal data."""

import random

import corpus_pipeline


def test_stages_take_effect_and_lead_to_packed_sequences(spark, scratch):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    rows = [(i, text(120), "en", f"s{i % 2}", 0) for i in range(60)]
    rows += [(100, rows[3][1], "en", "s1", 0), (101, rows[3][1] + " end", "en", "s0", 0)]  # copies
    rows += [(102, "### " * 200, "en", "s0", 0), (103, None, None, None, None), (104, "", "en", "s0", 0)]
    rows += [(105, text(90) + " write to someone@example.com", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
        ids.append({r.doc_id for r in docs.collect()})
    assert ids[0] == {*range(60), 100, 101, 105}
    assert ids[1] == ids[2] == {*range(60), 105}
    assert ids[3] <= ids[2]
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} <= ids[2]
    assert "someone@" not in " ".join(r.text for r in packed)
    assert abs(sum(r.n_words for r in packed) - 60 * 120 - 94) < 5
