"""Encoding by way of remembered words against encoding whole texts, on texts made up for the tests."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ploidy.llm import jobs, token_files
from ploidy.llm.batches import slices_by_size
from ploidy.llm.units import UnitEncoder

TOKENIZER = Tokenizer.from_file(jobs.tokenizer_file(jobs.TOKENIZER))


def whole(texts):
    return [np.array(e.ids, "<u4") for e in TOKENIZER.encode_batch(texts, add_special_tokens=False)]


# So little memory that words are forgotten all the time.
ENCODERS = [UnitEncoder(whole, ("<|endoftext|>",)), UnitEncoder(whole, ("<|endoftext|>",), remembered=2_000), token_files._encoder(TOKENIZER.to_str())]
PIECES = ["the", "déjà", "мир,", "ªµß", "The", "it's", "don't.", "a,", "a's", "x!!", "...", "'", ",", "é", "日本", "12", "1.5%", "²", " ", "  ", "\n", "\t", "　", "\x1c", "<|endoftext|>", "\U0001f642", "á"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12), max_size=4), st.booleans())
def test_units_give_the_ids_of_whole_texts(parts, spaced):
    texts = [(" " if spaced else "").join(p) for p in parts]
    for encoder in ENCODERS:
        assert encoder.encode(texts) == [x.tobytes() for x in whole(texts)]
        assert encoder.size <= max(encoder.remembered, 20_000)


def test_known_words_do_not_go_through_the_tokenizer_again():
    seen = []
    encoder = UnitEncoder(lambda texts: seen.extend(texts) or whole(texts), remembered=2_000_000)
    texts = [" ".join(f"w{i:x}." for i in range(start, start + 1_000)) for start in range(0, 20_000, 1_000)]
    first = [encoder.encode([t]) for t in texts]
    seen.clear()
    assert [encoder.encode([t]) for t in texts] == first == [[x.tobytes()] for x in whole(texts)]
    assert sum(map(len, seen)) < 1_000


def test_slices_by_size_hold_every_row_once():
    texts = [None, "ab", "", "x" * 25, "é", None, "abcdefgh", "i"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    parts = [p.column(0).to_pylist() for p in slices_by_size(batch, "text", 10)]
    assert sum(parts, []) == texts and len(parts) > 2
    assert all(sum(len((t or "").encode()) for t in p[1:]) < 10 for p in parts)
    assert [p.num_rows for p in slices_by_size(batch.slice(0, 0), "text")] == [0]
