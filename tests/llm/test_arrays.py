"""Tests for the vectorised word helpers against a regex reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storylink.llm.arrays import block_ranges, split_words
from tests.llm.corpus import words_of

text_lists = st.lists(st.none() | st.text("aAb é\x00\t\n ", max_size=60), max_size=8)


@settings(deadline=None, database=None)
@given(text_lists)
def test_word_bounds_hashes_and_codes_match_regex_reference(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    assert list(words.bounds[1:] - words.bounds[:-1]) == list(map(len, expected))
    flat_words = [word for doc_words in expected for word in doc_words]
    for values in (words.hashes(), words.codes()):
        assert (
            len(set(values))
            == len(set(flat_words))
            == len(set(zip(values, flat_words, strict=True)))
        )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    assert len(set(split_words(pa.array(variants)).hashes())) == 41


@settings(deadline=None, database=None)
@given(text_lists, st.integers(1, 100))
def test_blocks_cover_every_text_once(texts, block_bytes):
    ranges = block_ranges(pa.array(texts, pa.string()), block_bytes)
    assert [text for row_slice in ranges for text in texts[row_slice]] == texts
