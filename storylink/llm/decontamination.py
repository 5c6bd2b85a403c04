"""Detect benchmark passages in training documents by winnowing, using only built-in functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word n-gram and keeps only the
minimum hash of each sliding window. Two texts that share a full window select the same hash in it,
so joining on these fingerprints (under a third of all hashes) misses no shared passage. Each hit
is then expanded to the surrounding candidate windows, which are verified word for word.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylink.functions.columns import with_computed_once
from storylink.llm.columns import ROW_KEY_BYTES, doc_id, row_key, text_or_empty
from storylink.operators.skew import broadcast_or_skew_join
from storylink.scratch import Workspace, materialize_with_metrics

WINDOW_WORDS = 10
GRAM_WORDS = 5
# A word is a run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of
    an item, or the whole item if it is shorter. Matching ignores ASCII case and punctuation.
    ``gram_words`` affects only performance.

    Returns a row per input row: ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions) and
    ``items`` (the ids as strings), both sorted. Null and empty texts have no words and match
    nothing, on either side. Duplicate documents each get a row; a duplicate item is listed once;
    an item with a null id can match but is not listed. Other columns are ignored.
    """
    contaminated, n_bytes = _find_contaminated_docs(
        docs, benchmark, window_words, gram_words
    )
    n_words = F.size(_words()).cast("long")
    word_counts = docs.select(
        doc_id(), n_words.alias("n_words"), row_key().alias("key")
    )
    return broadcast_or_skew_join(
        word_counts, contaminated, n_bytes, ["key"], "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    contaminated, n_bytes = _find_contaminated_docs(
        docs, benchmark, window_words, gram_words
    )
    keyed = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    return broadcast_or_skew_join(
        keyed, contaminated.select("key"), n_bytes, ["key"], "left_anti"
    ).select("doc.*")


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, int]:
    """Return ``hit_words`` and ``items`` per contaminated ``key``, and their estimated bytes."""
    if not 1 <= gram_words <= window_words:
        raise ValueError("a window must hold at least one gram")
    texts = docs.select(row_key().alias("key"), "text")
    with Workspace(docs.sparkSession, "winnowing") as workspace:
        windows, metrics = workspace.hold_measured(
            _item_windows(benchmark, window_words, gram_words),
            spans=F.collect_set("span"),
            n_windows=F.count("*"),
            n_bytes=_total_bytes(F.octet_length("window") + 24 * F.size("items")),
        )
        item_hashes = windows.select("span", "fingerprint", "length").distinct()
        doc_hashes = winnow(
            _with_words(texts), sorted(metrics["spans"]) or [window_words], gram_words
        )
        hits = broadcast_or_skew_join(
            doc_hashes, item_hashes, 64 * metrics["n_windows"], ["span", "fingerprint"]
        )
        candidates, candidate_metrics = workspace.hold_measured(
            _expand_hits_to_extents(hits, gram_words),
            n_bytes=_total_bytes(32 * F.size("extents")),
        )
        passages = _extract_candidate_windows(
            broadcast_or_skew_join(
                texts, candidates, candidate_metrics["n_bytes"], ["key"]
            )
        )
        matches = broadcast_or_skew_join(
            passages, windows.select("window", "items"), metrics["n_bytes"], ["window"]
        )
        contaminated, contaminated_metrics = materialize_with_metrics(
            _aggregate_hits_by_document(matches),
            "contaminated",
            n_bytes=_total_bytes(4 * F.size("hit_words") + 24 * F.size("items")),
        )
    return contaminated, contaminated_metrics["n_bytes"]


def _total_bytes(value_bytes: Column) -> Column:
    return F.coalesce(F.sum(value_bytes + ROW_KEY_BYTES), F.lit(0))


def _words() -> Column:
    # Splitting on a single character avoids a regex and is several times faster.
    normalised = F.translate(
        text_or_empty(),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalised, " "), "")


def _with_words(df: DataFrame) -> DataFrame:
    return with_computed_once(df, "words", _words()).drop("text")


def _gram_hashes(words: Column, gram_words: int) -> Column:
    """Hash each word n-gram, where n is the smaller of ``gram_words`` and ``span``."""
    gram_size = F.least("span", F.lit(gram_words))
    starts = F.sequence(F.lit(1), F.size(words) - gram_size + 1)
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, gram_size))
    )


def _grams_per_span(gram_words: int) -> Column:
    return F.greatest(F.col("span") - gram_words + 1, F.lit(1))


def _item_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return each distinct window with its items and the fingerprint of its first ``span`` words.

    A short item is fingerprinted by its first n-gram, so items of different lengths share a span.
    """
    items = _with_words(
        benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    )
    length = F.col("length")
    span = F.when(length.between(gram_words, window_words - 1), gram_words).otherwise(
        length
    )
    window = F.array_join(F.slice("words", "first", length), " ")
    fingerprint = F.array_min(
        _gram_hashes(F.slice("words", "first", "span"), gram_words)
    )
    return (
        items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .filter(length > 0)
        .withColumn("span", span)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
        )
        .groupBy(
            window.alias("window"), fingerprint.alias("fingerprint"), "span", "length"
        )
        .agg(F.collect_set("item").alias("items"))
    )


def winnow(tokenized: DataFrame, spans: Sequence[int], gram_words: int) -> DataFrame:
    """Select fingerprints from each row's ``words`` so every window of ``span`` words has one.

    Returns ``key``, ``span``, ``fingerprint`` (a window's minimum n-gram hash) and ``place`` (the
    offset of the first window that selected that n-gram). Ties go to the rightmost n-gram.
    """
    with_spans = tokenized.withColumn("span", F.explode(F.lit(list(spans))))
    with_spans = with_spans.filter(F.size("words") >= F.col("span"))
    hashed = with_computed_once(
        with_spans, "grams", _gram_hashes(F.col("words"), gram_words)
    )
    offset = F.col("place")
    width = _grams_per_span(gram_words)

    def min_hash_at(start: Column) -> Column:
        steps = range(max(*spans, gram_words + 1) - gram_words + 1)
        return F.least(
            *(F.when(step < width, F.get("grams", start + step)) for step in steps)
        )

    min_hash = F.col("fingerprint")
    last_hash = F.get("grams", offset + width - 1)
    return (
        hashed.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.size("grams") - width))
        )
        .withColumn("fingerprint", min_hash_at(offset))
        .filter(
            (offset == 0)
            | (min_hash == last_hash)
            | (min_hash != min_hash_at(offset - 1))
        )
        .select("key", "span", "fingerprint", "place")
    )


def _expand_hits_to_extents(hits: DataFrame, gram_words: int) -> DataFrame:
    """Collect, per document, the ``extents`` of windows that may have selected a matched n-gram."""
    starts = F.sequence("place", F.col("place") + _grams_per_span(gram_words) - 1)
    return (
        hits.withColumn("start", F.explode(starts))
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "length")).alias("extents"))
    )


def _extract_candidate_windows(candidates: DataFrame) -> DataFrame:
    start, length = F.col("start"), F.col("length")
    window = F.array_join(F.slice("words", start + 1, length), " ")
    return (
        _with_words(candidates)
        .select("key", "words", F.inline("extents"))
        .filter(start + length <= F.size("words"))
        .select("key", start, length, window.alias("window"))
    )


def _aggregate_hits_by_document(matches: DataFrame) -> DataFrame:
    def union_arrays(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    word_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    return matches.groupBy("key").agg(
        union_arrays(word_positions).alias("hit_words"),
        union_arrays(F.col("items")).alias("items"),
    )
