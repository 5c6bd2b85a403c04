"""Batch-encode texts to token ids with a tokenizer from the ``tokenizers`` library.

A byte-level tokenizer splits a text into words before applying merges, so a word's ids do not
depend on its context. Each distinct word is therefore encoded once per worker and cached, which is
several times faster than encoding full texts and produces identical ids.
"""

import json
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from storylink.llm.arrays import sizes_to_offsets, sorted_distinct, to_binary, to_bytes

# Per-worker cache limit, about 30 MB. Once it is reached, uncached words are encoded each time.
MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 512
_EMPTY_CACHE = pa.record_batch(
    {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
)
_WORD_TERMINATORS = " .,;:!?\n"


def _byte_set(values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


_LETTERS = _byte_set(string.ascii_letters.encode())
_WORD_TERMINATOR_BYTES = _byte_set(_WORD_TERMINATORS.encode())
# Exclude bytes that can start an added token or whitespace (UTF-8 lead bytes are listed last).
_WORD_START_BYTES = ~_byte_set(
    string.punctuation.encode() + bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
)


def encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer is known to be independent across ``Encoder`` word boundaries."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"][0] not in string.punctuation
            or set(token["content"]) & set(_WORD_TERMINATORS)
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Encodes whole texts without adding special tokens, using an optional per-word ``cache``."""

    def __init__(
        self, tokenizer: Tokenizer, id_type: type, cache: list[pa.RecordBatch] | None
    ):
        """If ``cache`` is None, texts are passed to the tokenizer without being split."""
        self._tokenizer = tokenizer
        self._id_type = np.dtype(id_type)
        self._known = cache

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens."""
        if self._known is None:
            return self._encode_running(texts.fill_null("").to_pylist())
        data, offsets = to_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary(data, boundaries).cast(pa.string()).dictionary_encode()
        ids, word_offsets = to_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        text_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)] // self._id_type.itemsize
        )
        return ids.view(self._id_type), text_offsets

    def _encode_running(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [np.array(encoding.ids, self._id_type) for encoding in encodings]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids as raw bytes for the given distinct words, encoding any cache misses."""
        cache = pa.Table.from_batches([_EMPTY_CACHE, *self._known])
        hits = cache.filter(pc.is_in(cache["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        starts = range(0, len(misses), _WORDS_PER_CALL)
        encoded = [
            self._encode_words(misses[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        if encoded and len(cache) < MAX_CACHED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(misses), _MAX_CACHED_WORD_LENGTH
            )
            self._known.append(pa.concat_batches(encoded).filter(is_cacheable))
        entries = pa.concat_batches([_EMPTY_CACHE, *hits.to_batches(), *encoded])
        return entries["ids"].take(pc.index_in(words, entries["word"]))

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ids = to_binary(np.array(encoding.ids, self._id_type), offsets)
        return pa.record_batch({"word": words, "ids": ids})


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find split offsets between texts, before a word's leading space and after its last letter."""
    is_word_start = (data[:-1] == ord(" ")) & _WORD_START_BYTES.take(data[1:])
    is_word_start[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    is_word_end = _LETTERS.take(data[:-1]) & _WORD_TERMINATOR_BYTES.take(data[1:])
    boundaries = [
        offsets,
        np.flatnonzero(is_word_start),
        np.flatnonzero(is_word_end) + 1,
    ]
    return sorted_distinct(np.concatenate(boundaries))
