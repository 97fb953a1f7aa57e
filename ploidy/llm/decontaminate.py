"""Finding passages of benchmark items in training texts.

The items form a BM25 inverted index. Every passage of a text (a window of words) is a query, and all
items whose score passes a threshold are retrieved. As in block-max WAND, a term's posting list names
the blocks of items that have it, each with the term's largest weight there; a block whose largest
weights can't add up to the threshold for a passage is skipped, and the items of all others are scored
exactly.
Scores are shares of the score that an item reaches against its own text.

A retrieved item counts only if its question and its answer, compared as word shingles, both occur
at the place. An item without an answer of its own has its last sentence as the answer, and counts
too if it occurs as a whole: in a short sentence, one changed word leaves few shingles.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import InitVar, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ploidy.llm.batches import map_rows

WORD = re.compile(r"\w+")
# A passage is two neighbouring cells of so many words; passages overlap by one cell.
CELL_WORDS = 32
BLOCK_ITEMS = 8
# Share of an item's own score at which it is retrieved.
RETRIEVE = 0.5
SHINGLE_WORDS, SIMILARITY = 5, 0.8
# Items in one index, which is sent to every worker; more items take further passes over the texts.
ITEMS_AT_ONCE = 4_096
K1, B = 1.2, 0.75


def shingles(words: list[str], size: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    """All runs of ``size`` words."""
    return set(zip(*(words[i:] for i in range(size))))


def share_found(part: list[str], around: list[str]) -> float:
    """Share of the shingles of ``part`` that ``around`` has; a part of fewer than five words is one shingle."""
    if not part:
        return 1.0
    size = min(SHINGLE_WORDS, len(part))
    own = shingles(part, size)
    return len(own & shingles(around, size)) / len(own)


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of everything but the last sentence, and of the last sentence."""
    sentences = [w for s in re.split(r"(?<=[.!?])\s+", text.lower()) if (w := WORD.findall(s))]
    return [w for s in sentences[:-1] for w in s], sentences[-1] if sentences else []


@dataclass
class Rarity:
    """How many items have a term, and how long items are, over the whole benchmark."""

    items_with: Counter[str] = field(default_factory=Counter)
    items: int = 0
    words: int = 0

    def add(self, words: list[str]) -> None:
        self.items_with.update(set(words))
        self.items += 1
        self.words += len(words)

    def weights(self, words: list[str]) -> dict[str, float]:
        """BM25 weight of every term of an item, as a share of what one passage of the item reaches."""
        own = {}
        for w, often in Counter(words).items():
            rare = np.log(1 + (self.items - self.items_with[w] + 0.5) / (self.items_with[w] + 0.5))
            own[w] = rare * often * (K1 + 1) / (often + K1 * (1 - B + B * len(words) * self.items / self.words))
        # A long item never lies in one passage as a whole; a cell's worth of it has to do.
        whole = sum(own.values()) * min(1, CELL_WORDS / len(words))
        return {w: x / whole for w, x in own.items()}


@dataclass
class ItemIndex:
    """Posting lists of the items' terms: blocks of items and the largest weight in each."""

    keys: list[int]
    questions: list[list[str]]
    answers: list[list[str]]
    answered: list[bool]  # whether the item has an answer of its own
    rarity: InitVar[Rarity]
    numbers: dict[str, int] = field(init=False)
    weights: list[dict[int, float]] = field(init=False)

    def __post_init__(self, rarity: Rarity) -> None:
        self.numbers, self.weights = {}, []
        largest: dict[tuple[int, int], float] = {}
        for i, words in enumerate(q + a for q, a in zip(self.questions, self.answers)):
            own = {self.numbers.setdefault(w, len(self.numbers)): x for w, x in rarity.weights(words).items()}
            self.weights.append(own)
            for n, x in own.items():
                largest[n, i // BLOCK_ITEMS] = max(largest.get((n, i // BLOCK_ITEMS), 0.0), x)
        postings = sorted(largest)
        terms = np.array([n for n, _ in postings], np.int64)
        self.blocks, self.most = np.array([b for _, b in postings], np.int64), np.array([largest[p] for p in postings])
        self.starts = np.searchsorted(terms, np.arange(len(self.numbers) + 1))

    def retrieve(self, words: list[str]) -> dict[int, list[int]]:
        """Passages (by number of their first cell) in which an item reaches the threshold, by item."""
        none, blocks = len(self.numbers), max(1, -(-len(self.keys) // BLOCK_ITEMS))
        terms = np.fromiter((self.numbers.get(w, none) for w in words), np.int64, len(words))
        cells = np.arange(len(terms)) // CELL_WORDS
        known = np.unique((cells * (none + 1) + terms)[terms < none])  # a term counts once in a cell
        cell, term = known // (none + 1), known % (none + 1)
        lengths = self.starts[term + 1] - self.starts[term]
        ends = np.cumsum(lengths)
        posting = np.repeat(self.starts[term] - ends + lengths, lengths) + np.arange(lengths.sum())
        at = np.repeat(cell, lengths) * blocks + self.blocks[posting]
        bounds = np.bincount(at, self.most[posting], (len(words) // CELL_WORDS + 2) * blocks).reshape(-1, blocks)
        found: dict[int, list[int]] = {}
        for passage, block in zip(*np.nonzero(bounds[:-1] + bounds[1:] >= RETRIEVE - 1e-9)):
            own = set(terms[passage * CELL_WORDS : (passage + 2) * CELL_WORDS].tolist())
            for item in range(block * BLOCK_ITEMS, min(len(self.keys), (block + 1) * BLOCK_ITEMS)):
                weights = self.weights[item]
                if sum(weights[t] for t in own & weights.keys()) >= RETRIEVE:
                    found.setdefault(item, []).append(int(passage))
        return found

    def matches(self, text: str) -> list[tuple[int, float, float]]:
        """Key, share of the question and share of the answer, for every item that ``text`` holds."""
        words, out = WORD.findall(text.lower()), []
        for item, passages in self.retrieve(words).items():
            question, answer = self.questions[item], self.answers[item]
            reach = len(question) + len(answer)
            most, best = 0.0, (0.0, 0.0)
            for passage in passages:
                around = words[max(0, passage * CELL_WORDS - reach) : (passage + 2) * CELL_WORDS + reach]
                shares = share_found(question, around), share_found(answer, around)
                found = min(shares) if self.answered[item] else max(min(shares), share_found(question + answer, around))
                if found > most:
                    most, best = found, shares
                if most == 1:
                    break
            if most >= SIMILARITY:
                out.append((self.keys[item], *best))
        return sorted(out)


def contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", answer: str | None = None, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Add ``items``: the benchmark items that ``text`` holds, with the shares of question and answer found.

    ``benchmark`` has the columns ``item`` and ``text`` and, if named, ``answer``. Items without a key
    or with fewer than ``SHINGLE_WORDS`` words are no items, as such short ones occur by chance. Repeated
    items count once, and null or empty texts hold none.
    """
    known = benchmark.where(F.col(item).isNotNull() & F.col("text").rlike(r"\w")).select(item, "text", F.col(answer).alias("answer") if answer else F.lit(None).cast("string").alias("answer")).distinct()
    parts = max(1, -(-known.count() // items_at_once))
    df = df.drop("items")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    df = df.withColumn("items", F.expr("cast(array() as array<struct<item_id:bigint,question:double,answer:double>>)"))
    schema = ", ".join([*kept, "items array<struct<item_id:bigint,question:double,answer:double>>"])

    def items_of(part: int) -> list[tuple[int, list[str], list[str], bool]]:
        """Key, question, answer and whether the answer is the item's own."""
        rows = known.where(F.pmod(F.xxhash64(item, "text"), F.lit(parts)) == part).orderBy(item, "text").collect()
        split = [(WORD.findall(r["text"].lower()), WORD.findall(r["answer"].lower())) if r["answer"] else question_and_answer(r["text"]) for r in rows]
        return [(r[item], q, a, bool(r["answer"])) for r, (q, a) in zip(rows, split) if len(q) + len(a) >= SHINGLE_WORDS]

    rarity = Rarity()
    for part in range(parts):
        for _, question, last, _ in items_of(part):
            rarity.add(question + last)
    for part in range(parts):
        found = items_of(part)
        sent = df.sparkSession.sparkContext.broadcast(ItemIndex(*([x[i] for x in found] for i in range(4)), rarity))

        def search(batch: pa.RecordBatch, sent=sent) -> pa.RecordBatch:
            found = [
                [*(before or []), *({"item_id": k, "question": q, "answer": a} for k, q, a in sent.value.matches(t or ""))]
                for t, before in zip(batch.column(text).to_pylist(), batch.column("items").to_pylist())
            ]
            at = batch.schema.get_field_index("items")
            return batch.set_column(at, "items", pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("question", pa.float64()), ("answer", pa.float64())]))))

        df = map_rows(df, search, schema)
    return df
