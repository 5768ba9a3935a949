"""Column profiles: exact quartiles by distributed ranks, approximate ones within bounds."""

import random

import numpy as np

from shopstream.operators.profile import approx_profile, profile


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, None), (3.0, "c"), (4.0, "d"), (None, "e")], "price double, event_type string")
    rows = {r.column_name: r for r in profile(df, ["price", "event_type"]).collect()}
    price = rows["price"]
    assert (price.n, price.n_missing) == (5, 1)
    assert (price.q1, price.median, price.q3) == (1.75, 2.5, 3.25)
    assert (price.min, price.mean, price.max) == (1.0, 2.5, 4.0)
    text = rows["event_type"]
    assert (text.n, text.n_missing, text.median) == (5, 1, None)


def test_exact_quartiles_match_numpy_with_heavy_repeats(spark):
    rng = random.Random(3)
    values = [rng.choice([5.0, 5.0, 5.0, rng.uniform(0, 100)]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "price double")
    row = profile(df, ["price"], buckets=16).collect()[0]
    want = np.quantile(np.array(values), [0.25, 0.5, 0.75])
    assert np.allclose([row.q1, row.median, row.q3], want, rtol=0, atol=1e-9)


def test_approx_quartiles_are_values_within_rank_error(spark):
    rng = random.Random(5)
    values = sorted(rng.uniform(0, 1000) for _ in range(5000))
    df = spark.createDataFrame([(v,) for v in values], "price double")
    row = approx_profile(df, ["price"]).collect()[0]
    k = len(values)
    for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        rank = values.index(q) + 1
        assert abs(rank - p * k) <= 0.01 * k


def test_columns_without_values(spark):
    df = spark.createDataFrame([(None,), (None,)], "price double")
    row = profile(df, ["price"]).collect()[0]
    assert (row.n, row.n_missing, row.min, row.q1, row.mean) == (2, 2, None, None, None)
