"""From raw documents to token ids: drop toxic texts, near-duplicates and benchmark leaks, remove personal data, encode.

Each stage takes the documents that the one before it kept. All but the last return the columns of
``documents``. Columns beside ``doc_id`` and ``text`` may have any name and pass unchanged, but for
``n_chars``, which follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ploidy.llm import byte_bpe, decontaminate, jobs, personal_data, simhash, toxicity
from ploidy.sources.tables import fresh_work_path, read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and one column with all columns by number, so that no name can clash with an operator's own."""
    numbered = [F.lit(None).cast("int") if c in ("doc_id", "text") else F.col(f"`{c}`") for c in docs.columns]
    return docs.select("doc_id", "text", F.struct(*(c.alias(f"c{i}") for i, c in enumerate(numbered))).alias("others"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"others.c{i}").alias(c) for i, c in enumerate(docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.5."""
    scored = toxicity.score_texts(_packed(docs), toxicity.train(docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels")))
    return _unpacked(scored.where(F.col("score") < 0.5), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return _unpacked(simhash.keep_one_of_each(_packed(docs), jobs.SHINGLE_WORDS, jobs.DISTANCE), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.contaminated(_packed(docs), read_table(spark, sf_dir, "benchmark"))
    return _unpacked(found.where(F.size("items") == 0), docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced, and their new lengths."""
    clean = _unpacked(personal_data.find(_packed(docs), clean="text"), docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    ids = byte_bpe.encode_texts(docs.select("doc_id", "text"), jobs.tokenizer_file(jobs.RANKS))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet in the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    root = fresh_work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
