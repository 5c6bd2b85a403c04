"""Match posts to the news events they link to.

A link matches an event with the exact same URL whose date is within the lookback window ending on
the post's UTC date. If several events qualify, the latest date is chosen, then the lowest ID.

Joining posts to all events for their URL and ranking the pairs would be quadratic for a live page,
which has many of both. Instead, events are resolved first into a *link index* that maps each URL
to an event and a validity interval. The intervals never overlap, so a post joins to at most one
index row, needs no ID, and is shuffled once. The same join works on a stream.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylink.functions.columns import with_computed_once
from storylink.functions.links import first_link, normal_url
from storylink.functions.times import utc_date
from storylink.operators.catalog import with_keywords, with_serving_columns
from storylink.operators.ranking import first_row_per_group
from storylink.operators.skew import HotKeys, find_hot_keys, skew_join

LOOKBACK_DAYS = 7
# Posts join only to index rows in the same date bucket, however long a URL has been in use.
_DATE_BUCKET_DAYS = 32


def with_match_keys(posts: DataFrame, link: Column | None = None) -> DataFrame:
    """Add the join keys ``link`` (the post's first link by default) and ``post_date``."""
    link = first_link() if link is None else link
    return posts.withColumns({"link": link, "post_date": utc_date("post_ts")})


def filter_matchable_links(links: DataFrame) -> DataFrame:
    """Drop rows with a null ``link`` or ``post_date``."""
    return links.dropna(subset=["link", "post_date"])


def first_event_per_url(events: DataFrame) -> DataFrame:
    """Return the lowest event ID and the distinct event count for each URL and date."""
    return (
        events.dropna(subset=["url", "event_date"])
        .groupBy("url", "event_date")
        .agg(
            F.min("event_id").alias("event_id"),
            F.count_distinct("event_id").alias("n_events"),
        )
    )


def _min_event_id_per_link(
    events: DataFrame, group: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    carry_aggs = [F.min_by(name, "event_id").alias(name) for name in carry]
    valid_events = events.dropna(subset=["url", "event_date"])
    return valid_events.groupBy(F.col("url").alias("link"), *group).agg(
        F.min("event_id").alias("event_id"), *carry_aggs
    )


def build_link_index(
    events: DataFrame, lookback_days: int = LOOKBACK_DAYS, carry: Sequence[str] = ()
) -> DataFrame:
    """Map each ``link`` to the event that is valid from ``event_date`` to ``last_date``.

    ``carry`` lists small event columns to keep. Duplicate event rows do not affect the result.
    """
    next_date = F.lead("event_date").over(
        Window.partitionBy("link").orderBy("event_date")
    )
    last_date = F.least(
        F.date_add("event_date", lookback_days), F.date_sub(next_date, 1)
    )
    return _min_event_id_per_link(events, ["event_date"], carry).withColumn(
        "last_date", last_date
    )


def _stretch(date_col: str) -> Column:
    return F.floor(F.unix_date(date_col) / _DATE_BUCKET_DAYS)


def match_links(
    links: DataFrame,
    index: DataFrame,
    how: str = "inner",
    condition: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join rows with a ``link`` and a ``post_date`` to the index rows valid on that date."""
    date_buckets = F.sequence(_stretch("event_date"), _stretch("last_date"))
    is_valid = F.col("post_date").between(F.col("event_date"), F.col("last_date"))
    matched = skew_join(
        links.withColumn("_stretch", _stretch("post_date")),
        index.withColumn("_stretch", F.explode(date_buckets)),
        ["link", "_stretch"],
        how,
        is_valid if condition is None else is_valid & condition,
        hot or find_hot_keys(links, ["link"]),
    )
    return matched.drop("_stretch", "last_date")


def match_posts(
    posts: DataFrame, catalog: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each post that matches an event, enriched with all of that event's catalog columns.

    ``posts`` needs ``post_ts`` and ``urls``; duplicates are preserved. ``catalog`` must be unique
    on ``event_id``. Posts are matched to event IDs first, and the wide columns are joined last.
    """
    links = filter_matchable_links(with_match_keys(posts))
    index = build_link_index(catalog, lookback_days)
    hot_links = find_hot_keys(links, ["link"])

    def with_event_ids(df: DataFrame) -> DataFrame:
        return match_links(df, index, hot=hot_links).drop(
            "link", "post_date", "event_date"
        )

    # An event has one URL, so its ID can only be a hot key if its link is.
    hot_events = HotKeys(["event_id"], {})
    if hot_links.salts:
        hot_events = find_hot_keys(links, ["event_id"], derive=with_event_ids)
    return skew_join(with_event_ids(links), catalog, ["event_id"], hot=hot_events)


def match_archived_posts(
    posts: DataFrame, events: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Like ``match_posts``, but use raw events and mentions, and drop the posts' ``urls``.

    Posts are matched to event IDs first, so only the mentions of matched events are aggregated.
    """
    links = filter_matchable_links(with_match_keys(posts)).drop("urls")
    matches = match_links(links, build_link_index(events)).drop(
        "link", "post_date", "event_date"
    )
    return with_serving_columns(matches, events, mentions)


def match_distinct_posts(
    posts: DataFrame,
    events: DataFrame,
    post_columns: Sequence[str] = (),
    event_columns: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Match archived posts and deduplicate by ``post_id``; ``how="left"`` keeps unmatched posts.

    Returns ``post_id``, ``post_date``, ``link``, ``event_id``, ``event_date`` and the requested
    columns.
    """
    links = with_match_keys(posts).select("post_id", "post_date", "link", *post_columns)
    if how != "left":
        links = filter_matchable_links(links)
    # Deduplicate after the join, when there are fewer rows and the URL can be pruned.
    matches = match_links(links, build_link_index(events, carry=event_columns), how)
    return matches.dropDuplicates(["post_id"])


def match_as_of(
    links: DataFrame,
    events: DataFrame,
    key_columns: Sequence[str],
    carry: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """As-of join each link to the events whose ``slice_ts`` is at or before its ``seen_until``.

    An event is current for its URL and date from its delivery until one with a lower ID arrives.
    IDs are issued in order, so that leaves about one candidate per date, and never more than one
    per delivery. A link joins to at most one candidate per day of its lookback window.
    ``key_columns`` must uniquely identify a row of ``links``.
    """
    arrivals = _min_event_id_per_link(events, ["event_date", "slice_ts"], carry)
    arrival_window = Window.partitionBy("link", "event_date").orderBy("slice_ts")
    candidates = (
        arrivals.withColumn("_lowest", F.min("event_id").over(arrival_window))
        .filter(F.col("event_id") == F.col("_lowest"))
        .withColumn("_replaced", F.lead("slice_ts").over(arrival_window))
        .withColumn("last_date", F.date_add("event_date", LOOKBACK_DAYS))
    )
    as_of_ts = F.col("seen_until")
    valid_to = F.col("_replaced")
    is_current = (F.col("slice_ts") <= as_of_ts) & (
        valid_to.isNull() | (valid_to > as_of_ts)
    )
    matches = match_links(links, candidates, how, is_current).drop(
        "_lowest", "_replaced"
    )
    return first_row_per_group(matches, key_columns, [F.desc("event_date")])


def match_all_links(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Match every link in each post; ``link_no`` is the link's 1-based position."""
    exploded = posts.select(
        "post_id", "post_ts", F.posexplode("urls").alias("place", "link")
    )
    links = filter_matchable_links(with_match_keys(exploded, F.col("link")))
    matches = match_links(
        links, build_link_index(with_keywords(events), carry=["keywords"])
    )
    return matches.select(
        "post_id",
        (F.col("place") + 1).alias("link_no"),
        F.col("link").alias("url"),
        "event_id",
        "event_date",
        "keywords",
    ).distinct()


def match_by_day_of_month(
    posts: DataFrame, events: DataFrame, month: datetime.date
) -> DataFrame:
    """Match against one month's events by day of month alone, as the first deployment did.

    This misses the previous month's events and accepts posts from any month or year. It is
    equivalent to shifting every post date into ``month`` and matching as usual.
    """
    first_day = F.lit(month.replace(day=1))
    day = F.dayofmonth("post_date")
    shifted_links = filter_matchable_links(with_match_keys(posts)).select(
        "post_id",
        "link",
        F.greatest(day - LOOKBACK_DAYS, F.lit(0)).alias("day_from"),
        day.alias("day_to"),
        F.date_add(first_day, day - 1).alias("post_date"),
    )
    index = build_link_index(
        events.filter(F.col("event_date").between(first_day, F.last_day(first_day)))
    )
    matches = match_links(shifted_links, index)
    return matches.select(
        "post_id", "day_from", "day_to", "event_id", "event_date"
    ).distinct()


def match_normalized_urls(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Match on normalized URLs; ``is_exact`` indicates whether the raw URLs also match."""

    def normalize_links(df: DataFrame) -> DataFrame:
        return with_computed_once(df, "link", normal_url("raw_link")).filter(
            F.col("link") != ""
        )

    links = filter_matchable_links(with_match_keys(posts))
    links = links.select("post_id", "post_date", F.col("link").alias("raw_link"))
    # Many events share an article, so normalize URLs per article rather than per event.
    articles = _min_event_id_per_link(events, ["event_date"]).withColumnRenamed(
        "link", "raw_url"
    )
    articles = with_computed_once(articles, "url", normal_url("raw_url"))
    hot = find_hot_keys(links, ["link"], derive=normalize_links)
    matches = match_links(
        normalize_links(links), build_link_index(articles, carry=["raw_url"]), hot=hot
    )
    return matches.select(
        "post_id",
        F.col("link").alias("normal_url"),
        "event_id",
        (F.col("raw_link") == F.col("raw_url")).alias("is_exact"),
    ).distinct()


def match_via_mentions(
    posts: DataFrame, events: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Match posts on the event URL, falling back to the URL of any article that mentions it."""
    links = filter_matchable_links(with_match_keys(posts)).select(
        "post_id", "post_date", "link"
    )
    # Few mention URLs are ever linked, so filter out the rest first with a semi join.
    linked_mentions = skew_join(
        mentions.select("event_id", F.col("mention_url").alias("url")).dropna(),
        links.select(F.col("link").alias("url")).distinct(),
        ["url"],
        "left_semi",
    )
    mention_events = skew_join(
        linked_mentions.distinct(),
        events.select("event_id", "event_date").distinct(),
        ["event_id"],
        hot=find_hot_keys(mentions, ["event_id"]),
    )
    event_index = build_link_index(events).withColumn("matched_by", F.lit("event_url"))
    mention_index = build_link_index(mention_events).withColumn(
        "matched_by", F.lit("mention_url")
    )
    candidates = match_links(links, event_index.unionByName(mention_index))
    best_matches = first_row_per_group(
        candidates, ["post_id"], [F.col("matched_by") != "event_url"]
    )
    return best_matches.select("post_id", "event_id", "event_date", "matched_by")


def with_event_age(links: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``is_known`` and ``age_days`` to each link, with no lookback limit.

    ``is_known`` indicates whether a dated event has the link, and ``age_days`` is the age of the
    latest such event as of the post's date, or null if all are later. Each link is compared with
    every event date for its URL, so aggregate posts by link and date first.
    """
    event_dates = (
        events.dropna(subset=["url", "event_date"])
        .groupBy(F.col("url").alias("link"))
        .agg(F.collect_set("event_date").alias("_days"))
    )
    latest_date = F.array_max(F.filter("_days", lambda day: day <= F.col("post_date")))
    age_columns = {
        "is_known": F.col("_days").isNotNull(),
        "age_days": F.datediff("post_date", latest_date),
    }
    return (
        links.join(event_dates, "link", "left").withColumns(age_columns).drop("_days")
    )
