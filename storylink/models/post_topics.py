"""Extract per-event topics from posts that cite news, using LDA.

A single post is too short for topic inference, and reposts would inflate term counts. All posts
matching an event are therefore pooled into one document of distinct words. The number of feature
slots is capped; if the vocabulary is larger, words share slots rather than being dropped.
Frequent words are down-weighted rather than removed.
"""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylink.functions.text import content_words
from storylink.operators.matching import match_distinct_posts
from storylink.operators.ranking import number_sorted_rows, top_k
from storylink.operators.skew import skew_join
from storylink.scratch import Workspace, materialize
from storylink.session import shuffle_partitions

MAX_FEATURES = 1 << 17
# Words above this document frequency (as a fraction of events) are progressively down-weighted.
COMMON_WORD_SHARE = 0.01
WORDS_PER_TOPIC = 8
# Minimum share of an event's words required to report a secondary topic.
MIN_TOPIC_SHARE = 0.15

# Use strong priors: with the sparse defaults, short documents keep their random initial topics.
_TOPIC_PRIOR = 0.3
_WORD_PRIOR = 0.5
# Each iteration draws a corpus-sized sample. All 20 miss about one document in 500 million.
_LDA_ITERATIONS = 20


def extract_event_topics(
    posts: DataFrame,
    events: DataFrame,
    n_topics: int = 24,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Return each matched event's main topics with their ``share`` and ``top_words``.

    ``share`` is the topic's weighted fraction of the event's words. An event that has no words in
    common with any other gets one row with null topic columns.
    """
    matches = match_distinct_posts(posts, events, ["full_text"])
    with Workspace(posts.sparkSession, "topics") as workspace:
        word = F.explode_outer(content_words("full_text")).alias("word")
        event_words = workspace.hold(matches.select("event_id", word).distinct())
        matched_events = event_words.select("event_id").distinct()
        shared_words = _build_vocabulary(
            event_words.dropna(), matched_events.count(), workspace
        )
        vocabulary, n_words = workspace.hold_counted(shared_words)
        if not n_words:
            raise ValueError("the matched posts share no words to learn topics from")
        vocabulary = vocabulary.withColumn(
            "slot", F.col("word_no") % min(n_words, max_features)
        )
        feature_weights = workspace.hold(_compute_feature_weights(vocabulary))
        weighted_words = workspace.hold(
            skew_join(event_words, vocabulary.join(feature_weights, "slot"), ["word"])
        )
        documents = workspace.hold(_vectorize_events(weighted_words, feature_weights))
        topic_shares = workspace.hold(_infer_topic_shares(documents, n_topics))
        labelled_topics = topic_shares.join(
            _top_words_per_topic(weighted_words, topic_shares), "topic_no"
        )
        event_topics = matched_events.join(labelled_topics, "event_id", "left")
        return materialize(
            event_topics.select("event_id", "topic_no", "share", "top_words"), "topics"
        )


def _build_vocabulary(
    event_words: DataFrame, n_events: int, workspace: Workspace
) -> DataFrame:
    """Index the words that occur in at least two events, by descending frequency.

    ``prevalence`` is the fraction of events containing the word, smoothed to stay below one.
    """
    word_counts = workspace.hold(
        event_words.groupBy("word").count().filter(F.col("count") > 1)
    )
    indexed_words = number_sorted_rows(
        word_counts, [F.desc("count"), "word"], "word_no", workspace
    )
    return indexed_words.withColumn("prevalence", F.col("count") / (n_events + 1)).drop(
        "count"
    )


def _compute_feature_weights(vocabulary: DataFrame) -> DataFrame:
    """Weight each slot by its most frequent word, normalized to average one per occurrence."""
    prevalence = F.col("prevalence")
    weight = F.col("weight")
    raw_weights = vocabulary.groupBy("slot").agg(
        (F.least(F.lit(1.0), COMMON_WORD_SHARE / F.max(prevalence)) ** 2).alias(
            "weight"
        ),
        F.sum(prevalence).alias("prevalence"),
    )
    mean_weight = raw_weights.agg(
        F.sum(prevalence * weight) / F.sum(prevalence)
    ).first()[0]
    return raw_weights.select("slot", (weight / mean_weight).alias("weight"))


def _vectorize_events(event_words: DataFrame, feature_weights: DataFrame) -> DataFrame:
    """Encode each event's words as ``features``, counting a slot once regardless of post count."""
    active_features = F.sort_array(F.collect_set(F.struct("slot", "weight")))
    documents = (
        event_words.groupBy("event_id")
        .agg(active_features.alias("filled"))
        .select(
            "event_id",
            F.col("filled.slot").cast("array<string>").alias("slots"),
            F.aggregate("filled.weight", F.lit(0.0), lambda acc, x: acc + x).alias(
                "n_words"
            ),
        )
        .repartition(shuffle_partitions(event_words.sparkSession), F.hash("event_id"))
        .sortWithinPartitions("event_id")
    )
    weights = [weight for _, weight in sorted(feature_weights.collect())]
    slot_tokens = [str(slot) for slot in range(len(weights))]
    vectorizer = CountVectorizerModel.from_vocabulary(slot_tokens, "slots", "counts")
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    )
    return scaler.transform(vectorizer.transform(documents)).select(
        "event_id", "features", "n_words"
    )


def _infer_topic_shares(documents: DataFrame, n_topics: int) -> DataFrame:
    """Fit latent Dirichlet allocation on all documents and return the main topics of each."""
    lda = LDA(
        k=n_topics,
        maxIter=_LDA_ITERATIONS,
        subsamplingRate=1.0,
        docConcentration=[_TOPIC_PRIOR],
        topicConcentration=_WORD_PRIOR,
        optimizeDocConcentration=False,
        learningOffset=1.0,
        seed=0,
    )
    # Remove the prior from the topic distribution so that shares reflect only the observed words.
    n_words = F.col("n_words")
    share = (
        F.col("weight") * (n_words + n_topics * _TOPIC_PRIOR) - _TOPIC_PRIOR
    ) / n_words
    # A non-outer explode makes Spark filter out empty arrays first, which runs inference twice.
    return (
        lda.fit(documents)
        .transform(documents)
        .withColumn("weights", vector_to_array("topicDistribution"))
        .select("*", F.posexplode_outer("weights").alias("topic_no", "weight"))
        .filter(
            (share >= MIN_TOPIC_SHARE) | (F.col("weight") == F.array_max("weights"))
        )
        .select("event_id", "topic_no", share.alias("share"))
    )


def _top_words_per_topic(event_words: DataFrame, topic_shares: DataFrame) -> DataFrame:
    """Return each topic's top words, ranked by in-topic frequency and lift over the corpus."""
    topic_sizes = topic_shares.groupBy("topic_no").agg(F.sum("share").alias("size"))
    by_topic_word = skew_join(event_words, topic_shares, ["event_id"]).groupBy(
        "topic_no", "word", "prevalence"
    )
    in_topic_freq = F.col("sum(share)") / F.col("size")
    relevance = F.round(in_topic_freq * F.log(in_topic_freq / F.col("prevalence")), 9)
    scored = (
        by_topic_word.sum("share")
        .join(topic_sizes, "topic_no")
        .withColumn("relevance", relevance)
    )
    top_words = top_k(
        scored, ["topic_no"], [F.desc("relevance"), "word"], WORDS_PER_TOPIC
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank_no", "word")))["word"]
    return top_words.groupBy("topic_no").agg(
        F.array_join(sorted_words, " ").alias("top_words")
    )
