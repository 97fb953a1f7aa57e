"""Token ids in flat files, each id in the fewest bits that the vocabulary needs.

A file is a run of blocks, an index and a trailer, each followed by a line feed:

* block: ``IDS1``, bits per id, documents and ids in it (three unsigned 32-bit numbers), the
  documents' keys (signed 64-bit), the end of each document within the block (unsigned 32-bit), and
  the ids, packed from the lowest bit up;
* index: offset in the file and first id of every block, as pairs of unsigned 64-bit numbers;
* trailer: the index's offset and the file's number of ids (unsigned 64-bit), then ``IDSX``.

All numbers are little-endian. A reader finds any block through the trailer and unpacks it with a
few NumPy calls. The files are written by Spark's own text sink, so they can lie in any store that
Spark reaches and appear only when a task has been committed.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ploidy.llm.batches import slices_by_size
from ploidy.llm.units import UnitEncoder, byte_characters
from ploidy.session import ship_package
from ploidy.sources.tables import cut_lineage

# Ids after which a block ends; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
HEADER, TRAILER = struct.Struct("<4sIII"), struct.Struct("<QQ4s")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    out = []
    for start in range(0, len(ids), 1 << 17):  # a multiple of 8 ids fills whole bytes
        octets = ids[start : start + (1 << 17)].astype("<u4").view(np.uint8).reshape(-1, 4)
        out.append(np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes())
    return b"".join(out)


def unpack(raw: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed run, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        return np.frombuffer(raw, f"<u{bits // 8}", stop - start, start * bits // 8).astype("<u4")
    first = start * bits // 8
    flat = np.unpackbits(np.frombuffer(raw, np.uint8, -(-stop * bits // 8) - first, first), bitorder="little")
    flat = flat[start * bits - first * 8 :][: (stop - start) * bits].reshape(-1, bits)
    wide = np.zeros((stop - start, 32), np.uint8)
    wide[:, :bits] = flat
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def block_bytes(keys: list[int], found: list[bytes], bits: int) -> bytes:
    """A block of documents, given their keys and their ids as unsigned 32-bit integers."""
    ends = np.cumsum([len(x) // 4 for x in found]).astype("<u4")
    head = HEADER.pack(b"IDS1", bits, len(keys), int(ends[-1])) + np.array(keys, "<i8").tobytes() + ends.tobytes()
    return head + pack(np.frombuffer(b"".join(found), "<u4"), bits)


def trailer_bytes(index: int, ids: int) -> bytes:
    return TRAILER.pack(index, ids, b"IDSX")


class IdFile:
    """Random access to the content of one file."""

    def __init__(self, content: bytes | memoryview):
        self.content = content
        index, self.ids, mark = TRAILER.unpack_from(content, len(content) - TRAILER.size - 1)
        if mark != b"IDSX":
            raise ValueError("not a file of token ids")
        end = len(content) - TRAILER.size - 2
        self.blocks = np.frombuffer(content, "<u8", (end - index) // 8, index).reshape(-1, 2)

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray, int, memoryview]:
        """Document keys, document ends, bits per id and packed ids of a block."""
        at = int(self.blocks[number, 0])
        _, bits, documents, ids = HEADER.unpack_from(self.content, at)
        at += HEADER.size
        keys = np.frombuffer(self.content, "<i8", documents, at)
        ends = np.frombuffer(self.content, "<u4", documents, at + 8 * documents)
        at += 12 * documents
        return keys, ends, bits, memoryview(self.content)[at : at + -(-ids * bits // 8)]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the whole file."""
        out = [np.array([], "<u4")]
        firsts = [*self.blocks[:, 1].tolist(), self.ids]
        for number in range(int(np.searchsorted(self.blocks[:, 1], start, "right")) - 1, len(self.blocks)):
            if firsts[number] >= stop:
                break
            low, high = max(start, firsts[number]), min(stop, firsts[number + 1])
            if low < high:
                out.append(unpack(self.block(number)[3], self.block(number)[2], low - firsts[number], high - firsts[number]))
        return np.concatenate(out)


@cache
def _encoder(definition: str) -> UnitEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    special = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())

    def whole(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    # Words of letters are single pieces, so the model can have them without the search for pieces.
    characters = byte_characters()
    pieces = Tokenizer(tokenizer.model)
    pieces.pre_tokenizer = pre_tokenizers.Split(characters[ord("\t")], "isolated")

    def words(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in pieces.encode_batch_fast([t.encode().decode("latin-1").translate(characters) for t in texts])]

    return UnitEncoder(whole, special, words)


def write_ids(df: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``text`` and write files of ids at ``path``, in ascending order of ``key`` over all files.

    Texts are encoded as the tokenizer does by itself, so the name of a special token in a text gives that
    token. Every document ends with ``end_id``; null texts are empty and null keys, written as the smallest
    number, come first; rows of equal keys follow their texts. ``path`` must not exist yet.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    size = Tokenizer.from_str(definition.value).get_vocab_size()
    bits = max(1, (max(size - 1, end_id)).bit_length())
    end = np.array([end_id], "<u4").tobytes()
    ship_package(df.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, offset, total = [], 0, 0
        keys, found, ids = [], [], 0

        for batch in batches:
            for part in slices_by_size(batch, 1):
                texts = [t or "" for t in part.column(1).to_pylist()]
                for k, x in zip(part.column(0).to_pylist(), _encoder(definition.value).encode(texts)):
                    keys.append(-(2**63) if k is None else k)
                    found.append(x + end)
                    ids += len(x) // 4 + 1
                    if ids >= BLOCK_IDS:
                        index += [offset, total]
                        yield pa.RecordBatch.from_arrays([pa.array([raw := block_bytes(keys, found, bits)], pa.binary())], ["value"])
                        offset, total = offset + len(raw) + 1, total + ids
                        keys, found, ids = [], [], 0
        if keys:
            index += [offset, total]
            yield pa.RecordBatch.from_arrays([pa.array([raw := block_bytes(keys, found, bits)], pa.binary())], ["value"])
            offset, total = offset + len(raw) + 1, total + ids
        rest = [np.array(index, "<u8").tobytes(), trailer_bytes(offset, total)]
        yield pa.RecordBatch.from_arrays([pa.array(rest, pa.binary())], ["value"])

    ordered = df.select(F.col(key).cast("long"), text).repartitionByRange(F.col(key)).sortWithinPartitions(key, text)
    ordered.mapInArrow(blocks, "value binary").select(F.col("value").cast("string")).write.text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files at ``path``: key, file, place and number of ids, checksum.

    ``start`` counts the ids of all documents before it, over all files in their order.
    """
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = IdFile(memoryview(content.as_buffer()))
                for number, first in enumerate(file.blocks[:, 1].tolist()):
                    keys, ends, bits, packed = file.block(number)
                    raw = memoryview(unpack(packed, bits, 0, int(ends[-1])).tobytes())
                    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                    sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(keys)), pa.array(keys, mask=keys == -(2**63)), pa.array(starts + first), pa.array(ends - starts), pa.array(sums, pa.int64())],
                        ["file", "doc_id", "file_start", "n_tokens", "ids_crc32"],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    found = files.select(F.regexp_extract("path", "[^/]*$", 0).alias("file"), "content")
    found = cut_lineage(found.mapInArrow(documents, "file string, doc_id long, file_start long, n_tokens long, ids_crc32 long"))
    # One row per file, so a single ordered window is small.
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return found.join(F.broadcast(totals), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32", "file", "file_start"
    )
