"""Quality scores on texts made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from ploidy.llm import jobs, quality
from ploidy.llm.batches import is_held_out

WORDS = "the of and river stone light morning window garden paper quiet signal harbour copper thread lantern orbit meadow".split()


def text_of(seed, good):
    random = np.random.default_rng(seed)
    words = random.choice(WORDS, random.integers(20, 200))
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words) if seed % 2 else "click " * len(words)


def corpus(spark):
    """Every tenth text is bad; half of the good ones are known to be good, and no label names a bad one."""
    rows = [(i, text_of(i, i % 10 != 0), "mine") for i in range(3_000)]
    rows += [(5_000, None, "mine"), (5_001, "", "mine"), (None, "no key", "mine"), (1, rows[1][1], "mine"), (5_002, "word " * 100_000, "mine")]
    labels = [(i, 1) for i in range(3_000) if i % 10 and i % 2] + [(7, 1), (8, None), (None, 1), (9_999, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_bad_texts_are_told_without_bad_examples(spark):
    documents, labels = corpus(spark)
    model = quality.train(documents, labels)
    assert 0.7 < model.prior < 0.9  # 1,200 of 1,500 unlabelled texts are good: 0.8
    found = quality.score_texts(documents, model).withColumn("held_out", is_held_out(F.col("doc_id")))
    assert found.columns == ["doc_id", "text", "score", "held_out"]
    rows = found.collect()
    assert len(rows) == 3_005 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 3_000]
    right = sum((r.score >= jobs.GOOD_SCORE) == (r.doc_id % 10 != 0) for r in held)
    assert len(held) > 500 and right >= 0.98 * len(held)


def test_prior_is_the_share_of_good_texts():
    random = np.random.default_rng(5)
    for share in (0.2, 0.5, 0.8):
        good, mixed = random.normal(2, 1, 4_000), np.where(random.random(4_000) < share, random.normal(2, 1, 4_000), random.normal(-2, 1, 4_000))
        assert abs(quality.estimate_prior(good, mixed) - share) < 0.06


def test_no_texts_and_no_labels(spark):
    documents, labels = corpus(spark)
    model = quality.train(documents, labels.where("doc_id < 0"))
    assert {r.score for r in quality.score_texts(documents.limit(5), model).collect()} == {0.5}
    assert quality.score_texts(documents.where("doc_id < 0"), quality.train(documents.where("doc_id < 0"), labels)).collect() == []
