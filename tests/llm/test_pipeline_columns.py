"""The corpus pipeline keeps columns of any name."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_columns_of_any_name_pass_all_document_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    extra = ["items", "spans", "_k", "_h", "_toxicity", "score", "others", "a b"]
    docs = docs.select("*", *(F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in extra))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns
    rows = docs.collect()
    assert len(rows) > 50 and all(r[c] == f"{c} {r.doc_id}" for r in rows for c in extra)
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
