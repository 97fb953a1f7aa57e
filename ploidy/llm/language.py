"""Language of a text by cross-parsing: how few phrases of a language's sample text it consists of.

A suffix automaton of each language's sample recognises every passage that occurs in it. A text is
cut greedily into the longest passages that the automaton recognises. The better the sample's
language fits, the longer the passages and the fewer of them are needed. A larger sample has longer
passages to offer, so each phrase is weighed by what it takes to name it, as a place in the sample or
as a single byte: the logarithm of the sample's length plus 256.

Automata read UTF-8 bytes, so every script is told apart in full by a small alphabet. All texts of a
batch are parsed side by side: they are cut into stretches of equal length, and one step moves the
automaton on by a byte in every stretch at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ploidy.llm.batches import is_held_out, map_rows, with_columns

# Sample of a language: at most so many texts, and so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 80, 500
# Bytes parsed at a stretch.
STRETCH = 256
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def suffix_automaton(codes: list[int], alphabet: int) -> np.ndarray:
    """Transitions of the automaton of all substrings of ``codes``: state by code to state, -1 for none."""
    moves = np.full((2 * len(codes) + 2, alphabet), -1, np.int32)
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        state, at = len(following), last
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in following[at]:
            following[at][c] = state
            at = link[at]
        if at >= 0:
            to = following[at][c]
            if length[at] + 1 == length[to]:
                link[state] = to
            else:
                copy = len(following)
                following.append(dict(following[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and following[at].get(c) == to:
                    following[at][c] = copy
                    at = link[at]
                link[to] = link[state] = copy
        last = state
    for state, row in enumerate(following):
        moves[state, list(row)] = list(row.values())
    return moves[: len(following)]


class Parser:
    """Counts the phrases of texts against one sample per language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.parts = [self._automaton(encoded(samples[language])) for language in self.languages]
        self.weights = np.log([len(encoded(samples[language])) + 256 for language in self.languages])

    @staticmethod
    def _automaton(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code of every byte, and by state and code the next row's offset, doubled, plus 1 where a new phrase begins.

        Code 0 pads a stretch, code 1 is any byte that the sample lacks.
        """
        known = np.unique(sample)
        alphabet = len(known) + 2
        codes = np.ones(256, np.int32)
        codes[0], codes[known] = 0, np.arange(2, alphabet)
        moves = suffix_automaton(codes[sample].tolist(), alphabet)
        begun = np.where(moves[0] >= 0, moves[0], 0)
        table = np.where(moves >= 0, 2 * alphabet * moves, 2 * alphabet * begun + 1)
        table[0] += table[0] % 2 == 0  # the first byte of a text begins its first phrase
        table[:, 0] = 0
        return codes, table.astype(np.int32).ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Number of phrases by text and language."""
        coded = [encoded(t) for t in texts]
        lanes = np.array([-(-len(c) // STRETCH) for c in coded])
        grid = np.zeros((int(lanes.sum()), STRETCH), np.uint8)
        flat, at = grid.ravel(), 0
        for c, n in zip(coded, lanes.tolist()):
            flat[at : at + len(c)] = c
            at += n * STRETCH
        owner = np.repeat(np.arange(len(texts)), lanes)
        steps = np.ascontiguousarray(grid.T)
        out = np.zeros((len(texts), len(self.parts)))
        for k, (codes, table) in enumerate(self.parts):
            state, count = np.zeros(len(grid), np.int32), np.zeros(len(grid), np.int32)
            for step in steps:
                found = table[state + codes[step]]
                count += found & 1
                state = found >> 1
            out[:, k] = np.bincount(owner, weights=count, minlength=len(texts))
        return out


def encoded(text: str) -> np.ndarray:
    """The UTF-8 bytes of ``text``; 0 is kept free for padding."""
    return np.frombuffer(text.encode().replace(b"\0", b"\1"), np.uint8)


def normalised(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


@lru_cache(1)
def _parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(dict(samples))


def sample_languages(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", texts: int = SAMPLE_TEXTS, characters: int = SAMPLE_CHARACTERS) -> dict[str, str]:
    """Sample text of every language: a passage from each of ``texts`` labelled texts, chosen by a hash of their key.

    Another hash of the key sets where the passage of at most ``characters`` begins, so that headers
    which many texts share don't stand for the language. Only rows outside the held-out fold, with a language and a letter in the text, are used.
    """
    rows = df.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}") & ~is_held_out(F.col(key)))
    begin = F.pmod(F.hash(key), F.greatest(F.char_length(text) - characters, F.lit(0)) + 1) + 1
    rows = rows.select(F.col(lang).alias("_lang"), F.xxhash64(key).alias("_order"), F.substring(F.col(text), begin, F.lit(characters)).alias("_text"))
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy("_order", "_text"))
    found = rows.withColumn("_rank", rank).where(F.col("_rank") <= texts).orderBy("_lang", "_rank").collect()
    return {language: "\n".join(normalised(r["_text"]) for r in found if r["_lang"] == language) for language in {r["_lang"] for r in found}}


def identify(df: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, by how much more the runner-up needs in weighed phrases).

    A null text or one without a letter is ``und`` with score 0, as is every text without samples.
    Equal counts go to the language that comes first in the alphabet.
    """
    sent = df.sparkSession.sparkContext.broadcast(tuple(sorted(samples.items())))

    def predicted(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        written = [i for i, t in enumerate(texts) if LETTER.search(t)]
        if sent.value and written:
            parser = _parser(sent.value)
            counts = parser.phrases([normalised(texts[i]) for i in written]) * parser.weights
            best = counts.argmin(axis=1)
            least = counts.min(axis=1)
            counts[np.arange(len(written)), best] = np.inf
            scores[written] = 1 - least / np.maximum(counts.min(axis=1), 1)
            for i, k in zip(written, best.tolist()):
                names[i] = parser.languages[k]
        return with_columns(batch, lang_pred=pa.array(names), score=pa.array(scores))

    df = df.drop("lang_pred", "score")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    return map_rows(df, predicted, ", ".join([*kept, "lang_pred string", "score double"]))
