"""Detection of licence texts and notices anywhere in a document.

Texts and templates are split into normalised words. A passage matches a template if the Dice
coefficient of their word bigram sets (twice the intersection size over the sum of the set sizes)
reaches a threshold ``t``. This requires that neither set is more than ``(2 - t) / t`` times the
size of the other, or of their intersection. These bounds prune nearly all templates for a document
and limit the candidate passages for the rest. The scan is a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylink.llm.arrays import (
    ASCII_ALPHANUMERIC,
    block_ranges,
    chain,
    lookup_indices,
    split_words,
)
from storylink.llm.columns import doc_id
from storylink.llm.licence_templates import TEMPLATES

THRESHOLD = 0.85
# Words that notices use interchangeably, mapped to their canonical form.
_SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "library": "program",
    "https": "http",
    "v": "version",
}
_MATCHES = (
    "array<struct<licence: string, dice: double, first_word: bigint, n_words: bigint>>"
)


class _Match(NamedTuple):
    licence: str
    dice: float
    first_word: int
    n_words: int


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Search each full text for passages that match a template, given as ``(licence, text)``.

    Returns one row per input row: ``doc_id``, its ``matches``, and the ``licence`` and ``dice`` of
    the top match (null if there is none). Each licence is listed once, with its best passage;
    ``first_word`` and ``n_words`` count runs of ASCII letters and digits. Passages are ranked by
    shared minus unshared bigrams, with ties going to the earlier passage, then the earlier
    template. A passage is assigned to only one licence. Null and empty texts match nothing. Other
    columns are ignored.
    """
    scanner = _Scanner(templates, threshold)
    fields = zip(_Match._fields, (pa.string(), pa.float64(), pa.int64(), pa.int64()))
    list_type = pa.list_(pa.struct(fields))

    @F.arrow_udf(_MATCHES)
    def licence_matches(texts: pa.Array) -> pa.Array:
        results = [
            matches
            for rows in block_ranges(texts)
            for matches in scanner.scan(texts[rows])
        ]
        return pa.array(results, list_type)

    best = F.get("matches", 0)
    return docs.select(doc_id(), licence_matches("text").alias("matches")).select(
        "doc_id",
        best["licence"].alias("licence"),
        best["dice"].alias("dice"),
        "matches",
    )


class _Scanner:
    """Matches texts against templates indexed as sets of bigram ids."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        # Allow for floating-point error, so a coefficient exactly at the threshold still matches.
        self._threshold = threshold - 1e-9
        self._max_ratio = (2 - self._threshold) / self._threshold
        self._variants, self._standards = (
            split_words(pa.array(list(words))).hashes()
            for words in (_SYNONYMS, _SYNONYMS.values())
        )
        self._licences = [licence for licence, _ in templates]
        hashes, offsets = self._bigrams(
            pa.array([text for _, text in templates], pa.string())
        )
        template_bigrams = [
            hashes[start:end][:-1] for start, end in zip(offsets, offsets[1:])
        ]
        if not template_bigrams or not all(map(len, template_bigrams)):
            raise ValueError("there must be templates, each of two words or more")
        self._known = np.unique(np.concatenate(template_bigrams))
        self._holds = np.stack(
            [np.isin(self._known, bigrams) for bigrams in template_bigrams], axis=1
        )
        self._sizes = self._holds.sum(axis=0)
        self._longest = [
            int(len(bigrams) * self._max_ratio) for bigrams in template_bigrams
        ]

    def scan(self, texts: pa.Array) -> Iterator[list[_Match]]:
        hashes, offsets = self._bigrams(texts)
        bigram_ids = lookup_indices(self._known, hashes)
        n_known = np.diff(np.searchsorted(np.flatnonzero(bigram_ids >= 0), offsets))
        for start, end, may_match in zip(offsets, offsets[1:], n_known > 0):
            yield (
                self._matches(hashes[start:end], bigram_ids[start:end])
                if may_match
                else []
            )

    def _bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigram hash starting at each word (0 for a text's last word) and text offsets."""
        words = split_words(texts, ASCII_ALPHANUMERIC)
        hashes = words.hashes()
        synonym_ids = lookup_indices(self._variants, hashes)
        hashes[synonym_ids >= 0] = self._standards[synonym_ids[synonym_ids >= 0]]
        bigrams = chain(hashes, np.roll(hashes, -1))
        bigrams[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = 0
        return bigrams, words.bounds

    def _matches(self, hashes: np.ndarray, bigram_ids: np.ndarray) -> list[_Match]:
        positions = np.flatnonzero(bigram_ids >= 0)
        n_shared = self._holds[np.unique(bigram_ids[positions])].sum(axis=0)
        passages = []
        for template_id in np.flatnonzero(self._sizes <= n_shared * self._max_ratio):
            hits = positions[self._holds[bigram_ids[positions], template_id]]
            passages.extend(self._passages(hashes, hits, template_id))
        is_matched = np.zeros(len(hashes), bool)
        best_by_licence = {}
        for _, start, _, match in sorted(passages):
            span = slice(start, start + match.n_words)
            if not is_matched[span].any():
                is_matched[span] = True
                best_by_licence.setdefault(match.licence, match)
        return list(best_by_licence.values())

    def _passages(
        self, hashes: np.ndarray, hits: np.ndarray, template_id: int
    ) -> Iterator[tuple]:
        """Yield the best matching passage, if any, starting at each template bigram in the text."""
        size = self._sizes[template_id]
        window_ends = np.searchsorted(hits, hits + self._longest[template_id])
        for hit_index in np.flatnonzero(
            size <= (window_ends - np.arange(len(hits))) * self._max_ratio
        ):
            start = int(hits[hit_index])
            ends = hits[hit_index : window_ends[hit_index]] - start
            is_new = np.zeros(ends[-1] + 1, bool)
            is_new[
                np.unique(hashes[start : start + len(is_new)], return_index=True)[1]
            ] = True
            n_shared = np.cumsum(is_new[ends])
            total_sizes = np.cumsum(is_new)[ends] + size
            dice = 2 * n_shared / total_sizes
            scores = np.where(
                dice >= self._threshold, 3 * n_shared - total_sizes, -np.inf
            )
            best = scores.argmax()
            if scores[best] > -np.inf:
                match = _Match(
                    self._licences[template_id], dice[best], start, int(ends[best]) + 2
                )
                yield -scores[best], start, template_id, match
