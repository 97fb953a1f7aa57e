"""Hard negatives against a comparison of all rows, on small vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ploidy.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor string, bucket int"


def plain(rows, is_anchor, positives=5, negatives=10):
    rows = [(k, label, np.floor(256 * np.array(v)).astype(int)) for k, v, label, *_ in rows]
    out = []
    for key, label, q in rows:
        if not is_anchor(key):
            continue
        scored = sorted((-int(v @ q), k, own) for k, own, v in rows if len(v) == len(q) and k != key)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            out += [(key, positive, i + 1, k, -score, -s) for i, (s, k, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 50)
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 8))
    rows = []
    for i in range(600):
        v = centres[i % 4] + random.normal(size=8)
        rows.append((i, (v / np.linalg.norm(v) * np.exp(random.normal() * spread)).tolist(), i % 4 if i % 5 else 7, "mine", 1))
    rows += [(1000 + i, rows[i][1], i % 3, "mine", 1) for i in range(40)]  # ties
    rows += [(2000, [0.0] * 8, 1, "mine", 1), (2001, [1.0, 2.0], 1, "mine", 1), (2010, [2.0, 1.0], 1, "mine", 1), (2003, [1.0, 1.0], 2, "mine", 1)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, shard_values=1_500)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda k: k % 10 == 0)


def test_rows_that_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1, "", 0), (1, [1.0, 0.1], 1, "", 0), (2, [0.5, 0.5], 2, "", 0)]
    bad = [(None, [1.0, 0.0], 1, "", 0), (4, None, 2, "", 0), (5, [0.6, None], 2, "", 0), (6, [0.6, float("nan")], 2, "", 0), (7, [0.6, float("inf")], 2, "", 0), (8, [0.6, 0.1], None, "", 0), (9, [], 2, "", 0)]
    found = hard_negatives.mine(spark.createDataFrame(good + bad + good, SCHEMA), F.col("vec_id") == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 256 * 256, 128 * 256)]
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_coordinate_lists_leave_few_rows_to_compare():
    random = np.random.default_rng(1)
    x = random.normal(size=(2_000, 16))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    bucket = hard_negatives.Bucket(np.arange(2_000), np.zeros(2_000), x, np.argsort(unit.T, axis=1))
    for q in unit[:20]:
        rows = bucket.candidates(q, 0.9)
        assert set(np.flatnonzero(unit @ q >= 0.9)) <= set(rows) and len(rows) < 500


@pytest.mark.parametrize("look_values", [1, 1 << 30])  # rows are looked at one by one, or whole buckets multiplied
def test_best_rows_equal_a_full_sort(monkeypatch, look_values):
    monkeypatch.setattr(hard_negatives, "LOOK_VALUES", look_values)
    random = np.random.default_rng(5)
    x = np.floor(3 * random.normal(size=(900, 4)))  # few values, so many rows tie
    labels = np.arange(900) % 3
    unit = x / np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None]
    longest = np.argsort(-np.linalg.norm(x, axis=1), kind="stable")
    buckets = [hard_negatives.Bucket(rows, labels[rows], x[rows], np.argsort(unit[rows].T, axis=1)) for rows in np.split(longest, 3)]
    bands = [(2, 9), (5, 20), (-np.inf, np.inf)]
    for bands in (bands, bands[:2]):
        for anchor in x[:40]:
            found = hard_negatives.best_rows(buckets, anchor, lambda bucket, rows: bucket.labels[rows] != 1, bands, 7)
            for (least, most), (keys, scores) in zip(bands, found):
                want = sorted((-s, k) for k, s in enumerate(x @ anchor) if labels[k] != 1 and least <= s <= most)[:7]
                assert list(zip(-scores, keys)) == want


def test_lists_that_leave_most_rows_are_given_up_early():
    x = np.random.default_rng(2).normal(size=(2_000, 16))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    bucket = hard_negatives.Bucket(np.arange(2_000), np.zeros(2_000), x, np.argsort(unit.T, axis=1))
    assert bucket.candidates(unit[0], 0.1, most=500) is None
    assert len(bucket.candidates(unit[0], 0.99, most=500)) < 500
