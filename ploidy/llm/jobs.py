"""Runnable jobs over the text tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each takes the session and the folder that holds the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ploidy.llm import byte_bpe, decontaminate, language, neighbours, personal_data, quality, shards, simhash, token_files, toxicity
from ploidy.llm.batches import is_held_out
from ploidy.sources.tables import fresh_work_path, read_table

# Word shingles and bits in which fingerprints of near-duplicates differ at most.
SHINGLE_WORDS, DISTANCE = 3, 2
NEIGHBOURS, QUERY_EVERY = 20, 20
SHARDS = 40
# Score from which a text counts as good.
GOOD_SCORE = 0.3
RANKS, TOKENIZER, END_ID = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_data.find(read_table(spark, folder, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors to every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    index = neighbours.build_index(vectors).checkpoint()
    return neighbours.search(index, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = tokenizer_file(RANKS)
    ids = byte_bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    found = byte_bpe.decode_ids(ids, ranks)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.contaminated(documents, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.*")


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids to packed files and read each document's place and checksum from them."""
    path = fresh_work_path(spark, "token-ids") + "/files"
    token_files.write_ids(read_table(spark, folder, "documents"), path, tokenizer_file(TOKENIZER), END_ID)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document it is linked to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS, DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document; the shards have nearly equal numbers of bytes."""
    found = shards.assign(read_table(spark, folder, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a model that has not seen the held-out fold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = toxicity.score_texts(documents, toxicity.train(documents, read_table(spark, folder, "labels")))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by samples from outside the held-out fold."""
    documents = read_table(spark, folder, "documents")
    found = language.identify(documents.select("doc_id", "text"), language.sample_languages(documents))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, by a model that has not seen the held-out fold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = quality.score_texts(documents, quality.train(documents, read_table(spark, folder, "labels")))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
