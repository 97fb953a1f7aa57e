"""Byte-level BPE of whole texts by way of their space-separated units.

The split pattern of the byte-level vocabularies begins a new piece at every single space between
two visible characters, so a text's ids are those of its first unit followed by those of every
further unit with its leading space. Marks behind a word are pieces of their own as well. Arrow finds
the different units of a batch and puts the texts' ids together, each worker keeps the ids of the words
it has met, and only new words go through the tokenizer. A text with a space next to other white space
is encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Encode = Callable[[list[str]], list[np.ndarray]]
# Memory for the words that one worker process remembers, and what a word takes beside its characters and ids.
REMEMBERED_BYTES, WORD_BYTES = 32_000_000, 16
# New words encoded in one call, each followed by a tab, which is always a piece of its own.
JOINED = 128
# Printable bytes stand for themselves, all others for the characters from 256 on, in order.
PRINTABLE = (*range(33, 127), *range(161, 173), *range(174, 256))
# The first character behind the Latin, Greek and Cyrillic letters.
AFTER_CYRILLIC = "\u0530"
# Marks that are never in one piece with the word before them. An apostrophe may be.
MARKS = ".,;:!?%&*$#)]}>\""


def byte_characters() -> str:
    """The character for each of the 256 bytes."""
    others = iter(range(256, 512))
    return "".join(chr(b if b in PRINTABLE else next(others)) for b in range(256))


def id_lists(found: list[np.ndarray]) -> pa.LargeListArray:
    """Arrays of ids as one Arrow array of lists."""
    return pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, found)]), np.concatenate([np.array([], "<u4"), *found]))


def strings(array: pa.Array) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()


def joined_lists(lists: pa.LargeListArray, edges: np.ndarray) -> pa.LargeListArray:
    """Runs of neighbouring lists as one list each; ``edges`` are the places between the runs."""
    return pa.LargeListArray.from_arrays(lists.offsets.to_numpy()[edges], lists.values)


class UnitEncoder:
    """``encode_whole`` turns texts into arrays of unsigned 32-bit ids.

    ``special`` are strings that the tokenizer takes out of a text before it splits it. Texts with one
    of them are encoded whole. ``encode_words`` may be a faster way for texts that are only words of
    Latin, Greek or Cyrillic letters, each after a space and before a tab. Encoding a few megabytes of
    text at once is fastest.
    """

    def __init__(self, encode_whole: Encode, special: tuple[str, ...] = (), encode_words: Encode | None = None, remembered: int = REMEMBERED_BYTES):
        self.encode_whole, self.special, self.remembered = encode_whole, special, remembered
        self.encode_words = encode_words or encode_whole
        self.words, self.ids = pa.array([], pa.large_string()), id_lists([])
        (self.tab,) = encode_whole(["\t"])[0].tolist()

    @property
    def size(self) -> int:
        """Bytes that the remembered words take."""
        return self.words.nbytes + self.ids.nbytes + WORD_BYTES * len(self.words)

    def _learn(self, words: list[str], encode: Encode) -> None:
        """Remember the ids of words that have no white space at their ends and no tab."""
        texts = [" " + "\t ".join(words[i : i + JOINED]) + "\t" for i in range(0, len(words), JOINED)]
        flat = np.concatenate([np.array([], "<u4"), *encode(texts)])
        tabs = np.flatnonzero(flat == self.tab)
        ids = pa.LargeListArray.from_arrays(np.concatenate([[0], tabs - np.arange(len(tabs))]), flat[flat != self.tab])
        self.words = pa.concat_arrays([self.words, pa.array(words, pa.large_string())])
        self.ids = pa.concat_arrays([self.ids, ids])

    def _word_places(self, words: pa.LargeStringArray) -> pa.Int32Array:
        """Where every word's ids are; null if they depend on what follows the word."""
        if self.size > self.remembered:
            used = pc.index_in(words, self.words).drop_null()  # the words of these texts stay
            self.words, self.ids = self.words.take(used.unique()), self.ids.take(used.unique())
        places = pc.index_in(words, self.words)
        known, missing = len(self.words), words.filter(places.is_null())
        new = [w for w in strings(missing.unique()) if w and w == w.strip() and "\t" not in w]
        letters = {w for w in new if w.isalpha() and max(w) < AFTER_CYRILLIC}
        self._learn(list(letters), self.encode_words)
        self._learn([w for w in new if w not in letters], self.encode_whole)
        learnt = pc.index_in(missing, self.words.slice(known))
        return pc.replace_with_mask(places, places.is_null(), pc.add(learnt, pa.scalar(known, pa.int32())))

    def _unit_ids(self, units: pa.LargeStringArray) -> tuple[pa.LargeListArray, np.ndarray]:
        """Ids of every unit with a space before it, and which units' ids depend on what follows."""
        words = pc.utf8_rtrim(units, MARKS)
        words = pc.if_else(pc.match_substring_regex(words, r"[\pL\pN]$"), words, units)
        places = self._word_places(words)
        marked = np.flatnonzero(pc.not_equal(words, units))
        ends = [u[len(w) :] for u, w in zip(strings(units.take(marked)), strings(words.take(marked)))]
        ends = pa.array(ends, pa.string()).dictionary_encode()
        # Every unit is a word and an end, which is mostly the empty one behind all words.
        both = np.full((len(units), 2), len(units))
        both[:, 0] = np.arange(len(units))
        both[marked, 1] += 1 + ends.indices.to_numpy()
        ids = pa.concat_arrays([self.ids.take(places), id_lists([np.array([], "<u4"), *self.encode_whole(ends.dictionary.to_pylist())])])
        return joined_lists(ids.take(pa.array(both.ravel())), np.arange(0, 2 * len(units) + 1, 2)), places.is_null().to_numpy(zero_copy_only=False)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        if not texts:
            return []
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        offsets = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().copy()
        ids, odd = self._unit_ids(coded.dictionary)
        # First units have no space before them; they get codes of their own.
        codes[offsets[:-1]] = np.arange(len(odd), len(odd) + len(texts))
        odd = np.concatenate([odd, np.zeros(len(texts), bool)])
        ids = pa.concat_arrays([ids, id_lists(self.encode_whole([t.partition(" ")[0] for t in texts]))])
        found = joined_lists(ids.take(pa.array(codes)), offsets)
        flat, edges = memoryview(found.values.to_numpy()).cast("B"), (4 * found.offsets.to_numpy()).tolist()
        whole = np.logical_or.reduceat(odd[codes], offsets[:-1]).tolist()
        del split, coded, ids
        pa.default_memory_pool().release_unused()  # otherwise every worker keeps the most it ever took
        out = []
        for text, start, end, is_whole in zip(texts, edges, edges[1:], whole):
            is_whole = is_whole or any(s in text for s in self.special)
            out.append(self.encode_whole([text])[0].tobytes() if is_whole else bytes(flat[start:end]))
        return out
