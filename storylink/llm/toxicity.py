"""A toxicity classifier with identity-term bias mitigation.

Abusive text often names its target, so a naive classifier learns that "gay" or "muslim" is toxic.
To counter this, each labelled text that mentions a group is paired with counterfactuals that
mention other groups, and score differences within a pair are penalised (counterfactual logit
pairing; Garg et al., 2019).

The model is a sparse logistic regression on word and word-prefix features (``cues``). Weights are
non-negative and not normalised by text length, so benign text cannot dilute an insult. Spark counts
features over all deduplicated labelled texts and selects every significant one; only the final
step, fitting the weights, uses a bounded sample.
"""

import functools
import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylink.llm.arrays import (
    ALPHANUMERIC,
    block_ranges,
    blocks,
    mix_hash,
    lookup_indices,
    sorted_distinct,
    split_words,
)
from storylink.llm.columns import doc_id, sha256, text_or_empty
from storylink.llm.jaccard_join import near_duplicate_groups
from storylink.llm.paired_regression import fit_paired_regression, sigmoid
from storylink.operators.skew import HotKeys, broadcast_or_skew_join
from storylink.scratch import Workspace

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 100_000
PAIRING_PENALTY = 1.0
# Identity terms by category. A term is only swapped for another in the same tuple.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    ("male", "female", "transgender", "trans", "nonbinary"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("black", "white", "asian", "african", "european", "arab", "latino", "hispanic"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "russian",
        "turkish",
        "nigerian",
        "canadian",
    ),
    ("immigrants", "refugees", "foreigners", "locals", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
_SWAPS_PER_TEXT = 3
# Prefix lengths in bytes. Prefixes let rare inflections share features with related words.
_STEM_BYTES = (4, 5, 6, 7)
# Critical value of the likelihood-ratio test (G-test) at p = 0.005.
_MIN_EVIDENCE = 7.88
# Subtracted from a feature's toxic count to offset the bias of selecting among millions.
_CHANCE_TEXT_COUNT = 2
# Latin-1 symbols, general punctuation and CJK punctuation, otherwise treated as part of a word.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_COUNTING_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the hashes of features with non-zero weight, their weights and the bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score lowest."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.bias)
            for row_slice in block_ranges(texts):
                text_idx, feature_idx, _ = _extract_features(
                    texts[row_slice], self.cues
                )
                np.add.at(logits[row_slice], text_idx, self.weights[feature_idx])
            return pa.array(sigmoid(logits))

        return toxicity(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_penalty: float = PAIRING_PENALTY,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train a model on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Features are selected on all labelled texts, and weights are fitted on a hash-based sample of at
    most ``max_training_rows``. Labels with a null id or value are ignored, and conflicting labels
    resolve to toxic. Each group of exact or near duplicates contributes one text per distinct label.
    Other columns are ignored. With no labelled documents, the model has no features and gives every
    text the same low score.
    """
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        resolved_labels, n_labels = workspace.hold_counted(
            labels.dropna(subset=["doc_id", "toxic"])
            .groupBy(doc_id())
            .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        )
        texts = docs.select(doc_id(), text_or_empty().alias("text"))
        labelled = broadcast_or_skew_join(
            texts, resolved_labels, 48 * n_labels, ["doc_id"]
        )
        deduplicated, n_texts, n_toxic = _deduplicate_labelled(labelled, workspace)
        features, prior_weights = _select_features(deduplicated, n_texts, n_toxic)
        sample_keys = (
            deduplicated.select("draw").orderBy("draw").limit(max_training_rows)
        )
        sample = deduplicated.where(
            F.col("draw") <= F.lit(sample_keys.agg(F.max("draw")).first()[0])
        )
        examples = (
            _featurise(sample, features, identity_terms).toArrow().sort_by("draw")
        )
    fit = functools.partial(
        fit_paired_regression,
        examples["toxic"].to_numpy(),
        examples["cues"].combine_chunks(),
        examples["swapped"].combine_chunks(),
        pairing_penalty=pairing_penalty,
    )
    # Words that merely co-occur with insults also look predictive. An initial fit zeroes them out.
    is_active = fit(np.zeros(len(features)))[0] > 0
    weights, bias = fit(prior_weights * is_active)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(model.score() < threshold)


def swap_identities(
    text: str, identity_terms: Sequence[Sequence[str]], seed: int
) -> str:
    """Consistently replace each identity term in the text with another from the same category."""
    rng = random.Random(seed)
    replacements = {}
    for terms in identity_terms:
        shift = rng.randrange(1, len(terms))
        replacements.update(zip(terms, [*terms[shift:], *terms[:shift]]))
    return re.sub(
        r"[^\W_]+", lambda match: replacements.get(match[0].lower(), match[0]), text
    )


def _deduplicate_labelled(
    labelled: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int, int]:
    """Return one text per label and near-duplicate group, plus the total and toxic row counts.

    Each row gets a sampling hash in ``draw``. Duplicates with different labels are not merged, as
    the few words that differ are the most informative. The Jaccard join already collapses exact
    duplicates, so that needs no extra shuffle here: rows are selected by id, without their texts.
    """
    sample_key = F.xxhash64(sha256(F.col("text")), "toxic").alias("draw")
    row_id = F.monotonically_increasing_id().alias("row_no")
    keyed_texts = workspace.hold(labelled.select(sample_key, "text", "toxic", row_id))
    groups = near_duplicate_groups(keyed_texts.withColumnRenamed("row_no", "doc_id"))
    # The join never matches texts without words, so deduplicate those by their sampling hash.
    has_words = F.col("n_shingles") > 0
    group_key = F.when(has_words, F.col("component_id")).otherwise(F.col("draw"))
    representatives, metrics = workspace.hold_measured(
        groups.withColumnRenamed("doc_id", "row_no")
        .join(keyed_texts.drop("text"), "row_no")
        .groupBy(has_words, group_key, "toxic")
        .agg(F.min_by("row_no", "draw").alias("row_no")),
        n_texts=F.count("*"),
        n_toxic=F.count_if("toxic"),
    )
    selected_ids = representatives.select("row_no")
    n_texts = metrics["n_texts"]
    join_key = ["row_no"]
    deduplicated = broadcast_or_skew_join(
        keyed_texts,
        selected_ids,
        32 * n_texts,
        join_key,
        "left_semi",
        HotKeys(join_key, {}),
    )
    return deduplicated.drop("row_no"), n_texts, metrics["n_toxic"]


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (text index, feature index) pairs as two arrays, plus the feature hashes.

    Features are restricted to ``vocabulary`` if it is given.
    """
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    words = split_words(cleaned, ALPHANUMERIC)
    word_idx, word_hashes = pd.factorize(words.hashes())
    occurrence_idx = np.empty(len(word_hashes), np.int64)
    occurrence_idx[word_idx] = np.arange(len(word_idx))
    starts = words.starts[occurrence_idx]
    lengths = words.lengths[occurrence_idx]
    hash_columns = [word_hashes]
    for n_bytes in _STEM_BYTES:
        stem_hashes = words._replace(
            starts=starts, lengths=np.minimum(lengths, n_bytes)
        ).hashes()
        hash_columns.append(
            np.where(lengths >= n_bytes, mix_hash(stem_hashes), word_hashes)
        )
    hashes = np.stack(hash_columns, axis=1)
    features = sorted_distinct(hashes) if vocabulary is None else vocabulary
    features_by_word = lookup_indices(features, hashes.ravel()).reshape(hashes.shape)
    matched_idx = np.flatnonzero((features_by_word >= 0).any(axis=1)[word_idx])
    text_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))[matched_idx]
    feature_idx = features_by_word[word_idx[matched_idx]]
    pairs = sorted_distinct((text_idx[:, None] << 32 | feature_idx)[feature_idx >= 0])
    return pairs >> 32, pairs & 0xFFFFFFFF, features


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, _COUNTING_BLOCK_BYTES):
        text_idx, feature_idx, features = _extract_features(block["text"])
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        yield pa.record_batch(
            {
                "cue": features.view(np.int64),
                "in_toxic": np.bincount(feature_idx[is_toxic], minlength=len(features)),
                "in_clean": np.bincount(
                    feature_idx[~is_toxic], minlength=len(features)
                ),
            }
        )


def _select_features(labelled: DataFrame, n_texts: int, n_toxic: int) -> tuple:
    """Return the features significantly more frequent in toxic texts, and their univariate weights.

    Each weight is the feature's increase in log odds, multiplied by its smoothed precision.
    """

    def log_likelihood(toxic_count: Column, clean_count: Column) -> Column:
        terms = [
            F.when(n > 0, n * F.log(n / (toxic_count + clean_count))).otherwise(0)
            for n in (toxic_count, clean_count)
        ]
        return terms[0] + terms[1]

    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    total_toxic = F.lit(float(n_toxic))
    total_clean = F.lit(float(n_texts - n_toxic))
    g_statistic = 2 * (
        log_likelihood(toxic_count, clean_count)
        + log_likelihood(total_toxic - toxic_count, total_clean - clean_count)
        - log_likelihood(total_toxic, total_clean)
    )
    significant_features = (
        labelled.mapInArrow(
            _count_features, "cue bigint, in_toxic bigint, in_clean bigint"
        )
        .groupBy("cue")
        .agg(F.sum(toxic_count).alias("in_toxic"), F.sum(clean_count).alias("in_clean"))
        .where(
            (toxic_count * total_clean > clean_count * total_toxic)
            & (g_statistic >= _MIN_EVIDENCE)
        )
        .withColumn("evidence", g_statistic)
        .toArrow()
        .sort_by([("evidence", "descending"), ("cue", "ascending")])
    )
    features, toxic_freq, clean_freq = (
        column.to_numpy() for column in significant_features.columns[:3]
    )
    base_rate = (n_toxic + 1) / (n_texts + 2)
    discounted_freq = np.maximum(toxic_freq - _CHANCE_TEXT_COUNT, 0)
    odds = (discounted_freq + 2 * base_rate) / (clean_freq + 2 * (1 - base_rate))
    log_odds_ratio = np.maximum(np.log(odds * (1 - base_rate) / base_rate), 0)
    return features.view(np.uint64), log_odds_ratio * odds / (1 + odds)


def _featurise(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Encode each text (``cues``) and its counterfactuals (``swapped``) as feature indices."""
    identity_pattern = "|".join(
        re.escape(term) for terms in identity_terms for term in terms
    )

    def to_feature_lists(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx, _ = _extract_features(texts, features)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32))

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            has_identity_term = pc.match_substring_regex(
                block["text"], rf"(?i)\b({identity_pattern})\b"
            )
            counterfactuals = [
                swap_identities(row["text"], identity_terms, row["draw"] + swap_idx)
                for row in block.filter(has_identity_term).to_pylist()
                for swap_idx in range(_SWAPS_PER_TEXT)
            ]
            offsets = _SWAPS_PER_TEXT * np.cumsum([0, *has_identity_term.to_pylist()])
            swapped = pa.ListArray.from_arrays(
                offsets, to_feature_lists(pa.array(counterfactuals, pa.string()))
            )
            yield pa.record_batch(
                [
                    block["draw"],
                    block["toxic"],
                    to_feature_lists(block["text"]),
                    swapped,
                ],
                names=["draw", "toxic", "cues", "swapped"],
            )

    return sample.mapInArrow(
        featurise_batches,
        "draw bigint, toxic boolean, cues array<int>, swapped array<array<int>>",
    )
