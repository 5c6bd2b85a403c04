"""Forecast coverage duration and share volume one hour after news arrives.

Each forecast has three steps. ``build_*_examples`` builds one row per event or article, with its
label and features computed only from data delivered within that hour. ``train_*`` fits and saves
the model. ``score_*`` loads the saved model and predicts without using the label.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylink.functions.links import first_link
from storylink.functions.times import DAY, HOUR, MINUTE, shift_time
from storylink.operators.catalog import deduplicate_events, mention_lag
from storylink.operators.skew import skew_join
from storylink.scratch import materialize

HORIZON = HOUR
LONG_COVERAGE_MINUTES = DAY // MINUTE
SHARING_PERIOD = 7 * DAY

_DECLARED_COUNT_FEATURES = ("n_mentions", "n_sources", "n_articles")
_REPORT_FEATURES = ("early_reports", "recent_reports")
_COVERAGE_FEATURES = (*_DECLARED_COUNT_FEATURES, *_REPORT_FEATURES, "early_lag")
_SHARING_FEATURES = (
    *_DECLARED_COUNT_FEATURES,
    *_REPORT_FEATURES,
    "n_events",
    "early_posts",
    "recent_posts",
    "has_posts",
)
_SECTION_BUCKETS = 256


def _log_scale_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Log-scale counts, treating nulls and negatives as zero, and add the URL's site section."""
    scaled = {name: F.log1p(F.greatest(name, F.lit(0))) for name in feature_cols}
    section = F.regexp_extract("url", r"\A[^/]*//[^/]*/([^/?#]*)/", 1)
    return df.withColumns({**scaled, "section": section})


def _is_by_deadline(ts_col: str) -> Column:
    return F.col(ts_col) <= F.col("deadline")


def _is_near_deadline(ts_col: str) -> Column:
    return _is_by_deadline(ts_col) & (
        F.col(ts_col) > shift_time("deadline", -HORIZON // 2)
    )


def _count_mentions_per_delivery(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions by event and delivery, yielding at most 96 rows per event per day."""
    return mentions.groupBy("event_id", F.col("slice_ts").alias("delivered")).agg(
        F.count("*").alias("n"), F.max(mention_lag(MINUTE)).alias("lag")
    )


def _early_report_aggregates() -> list[Column]:
    return [
        F.sum(F.when(_is_by_deadline("delivered"), F.col("n"))).alias("early_reports"),
        F.sum(F.when(_is_near_deadline("delivered"), F.col("n"))).alias(
            "recent_reports"
        ),
    ]


def _fit_and_save(
    examples: DataFrame, feature_cols: Sequence[str], estimator: Estimator, path: str
) -> None:
    if examples.isEmpty():
        raise ValueError("there are no examples to learn from")
    section_hasher = FeatureHasher(
        inputCols=["section"], outputCol="sections", numFeatures=_SECTION_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=[*feature_cols, "sections"], outputCol="features"
    )
    Pipeline(stages=[section_hasher, assembler, estimator]).fit(examples).save(path)


def build_coverage_examples(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Build one row per event with its ``start``, first-hour features and ``is_long`` label."""
    event_windows = deduplicate_events(events).select(
        "event_id",
        "url",
        *_DECLARED_COUNT_FEATURES,
        F.col("slice_ts").alias("start"),
        shift_time("slice_ts", HORIZON).alias("deadline"),
    )
    examples = (
        event_windows.join(_count_mentions_per_delivery(mentions), "event_id", "left")
        .groupBy(*event_windows.columns)
        .agg(
            *_early_report_aggregates(),
            F.max(F.when(_is_by_deadline("delivered"), F.col("lag"))).alias(
                "early_lag"
            ),
            (F.count_if(F.col("lag") >= LONG_COVERAGE_MINUTES) > 0).alias("is_long"),
        )
    )
    return materialize(
        _log_scale_features(examples, _COVERAGE_FEATURES).drop("url"),
        "coverage-examples",
    )


def train_coverage_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression for ``is_long`` and save it to the new directory ``path``."""
    labelled = examples.withColumn("label", F.col("is_long").cast("double"))
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    _fit_and_save(labelled, _COVERAGE_FEATURES, estimator, path)


def score_coverage(examples: DataFrame, path: str) -> DataFrame:
    """Predict each event's ``probability`` of being covered for a day or more."""
    scored = PipelineModel.load(path).transform(examples)
    return scored.select(
        "event_id", "is_long", vector_to_array("probability")[1].alias("probability")
    )


def build_sharing_examples(
    posts: DataFrame, events: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Build one row per article with its ``start``, first-hour features and ``n_posts`` label."""
    events = events.dropna(subset=["url"]).select(
        "event_id", "url", "slice_ts", *_DECLARED_COUNT_FEATURES
    )
    start_times = events.groupBy("url").agg(F.min("slice_ts").alias("start"))
    articles = materialize(
        start_times.withColumn("deadline", shift_time("start", HORIZON)), "articles"
    )
    examples = (
        _article_news_features(articles, events, mentions)
        .join(_article_post_counts(articles, posts), "url", "left")
        .withColumns(
            {"n_posts": F.zeroifnull("n_posts"), "has_posts": F.sign("early_posts")}
        )
    )
    return materialize(
        _log_scale_features(examples, _SHARING_FEATURES), "sharing-examples"
    )


def _article_news_features(
    articles: DataFrame, events: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Count each article's first-hour events and take the maximum of their first-hour metrics."""
    early_events = skew_join(
        events, articles, ["url"], condition=_is_by_deadline("slice_ts")
    )
    max_aggs = [
        F.max(name).alias(name)
        for name in (*_DECLARED_COUNT_FEATURES, *_REPORT_FEATURES)
    ]
    return (
        deduplicate_events(early_events)
        .join(_count_mentions_per_delivery(mentions), "event_id", "left")
        .groupBy("event_id", "url", "start", *_DECLARED_COUNT_FEATURES)
        .agg(*_early_report_aggregates())
        .groupBy("url", "start")
        .agg(F.count("*").alias("n_events"), *max_aggs)
    )


def _article_post_counts(articles: DataFrame, posts: DataFrame) -> DataFrame:
    """Count posts received by each linked article's deadline and posts written after it."""
    links = posts.select("post_id", "post_ts", "received_at", first_link().alias("url"))
    is_early = _is_by_deadline("received_at")
    in_label_window = ~_is_by_deadline("post_ts") & (
        F.col("post_ts") <= shift_time("start", SHARING_PERIOD)
    )
    return (
        skew_join(
            links.dropna(subset=["url"]),
            articles,
            ["url"],
            condition=is_early | in_label_window,
        )
        .distinct()
        .groupBy("url")
        .agg(
            F.count_if(is_early).alias("early_posts"),
            F.count_if(_is_near_deadline("received_at")).alias("recent_posts"),
            F.count_if(in_label_window).alias("n_posts"),
        )
    )


def train_sharing_model(examples: DataFrame, path: str) -> None:
    """Fit a ridge regression for ``ln(1 + n_posts)`` and save it to the new directory ``path``."""
    labelled = examples.withColumn("label", F.log1p("n_posts"))
    _fit_and_save(
        labelled,
        _SHARING_FEATURES,
        LinearRegression(solver="normal", regParam=0.01),
        path,
    )


def score_sharing(examples: DataFrame, path: str) -> DataFrame:
    """Predict ``ln(1 + n_posts)`` for each article as ``predicted_log``."""
    scored = PipelineModel.load(path).transform(examples)
    return scored.select(
        "url", "n_posts", F.greatest("prediction", F.lit(0.0)).alias("predicted_log")
    )
