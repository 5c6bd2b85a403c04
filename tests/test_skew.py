"""Test the skew-handling operators against their standard equivalents."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storylink.operators import ranking
from storylink.operators.matching import build_link_index, match_links
from storylink.operators.skew import ROWS_PER_SALT_SETTING, find_hot_keys, skew_join
from tests.support import day, collect_sorted_rows, settings


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: a third have key 0; the rest are 10% null, otherwise keys below 500."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 10 != 0, F.col("id") % 500)
    return spark.range(3_000).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    small_df = spark.range(600).select(
        (F.col("id") % 300).alias("key"), (F.col("id") % 7).alias("limit")
    )
    expected = skewed.join(
        small_df.withColumnRenamed("key", "other"),
        (F.col("key") == F.col("other")) & (F.col("value") < F.col("limit")),
        how,
    )
    actual = skew_join(skewed, small_df, ["key"], how, F.col("value") < F.col("limit"))
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected.drop("other"))


def test_skew_join_rejects_join_types_that_would_duplicate_rows(skewed):
    with pytest.raises(ValueError):
        skew_join(skewed, skewed.select("key"), ["key"], "full")


def test_only_hot_keys_are_salted(spark, skewed):
    with settings(spark, {ROWS_PER_SALT_SETTING: "50"}):
        assert sorted(find_hot_keys(skewed, ["key"]).salts.values()) == [4, 20]


def test_hot_link_matches_are_distributed_across_partitions(spark, skewed):
    post_date = F.lit(day("2015-08-12"))
    links = skewed.select(
        "id", F.col("key").cast("string").alias("link"), post_date.alias("post_date")
    )
    events = links.toDF("event_id", "url", "event_date")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_SALT_SETTING: "10",
    }
    with settings(spark, shuffle_join_conf):
        matches = match_links(links, build_link_index(events))
        partition_sizes = [
            size
            for (size,) in collect_sorted_rows(
                matches.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 2_800 and max(partition_sizes) < 2_800 / 5


def test_running_totals_accumulate_across_buckets(skewed):
    input_df = skewed.dropna().withColumn(
        "peak", F.when(F.col("id") % 11 == 0, F.col("value"))
    )
    cumulative_window = Window.partitionBy("key").orderBy("id")
    expected = input_df.withColumns(
        {
            "value": F.sum("value").over(cumulative_window),
            "peak": F.max("peak").over(cumulative_window),
        }
    )
    actual = ranking.running_totals(
        input_df, ["key"], ["id"], F.floor(F.col("id") / 70), ["value"], ["peak"]
    )
    assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_row_numbers_are_consecutive_for_sparse_sort_keys(spark):
    sparse_df = spark.range(5_000).select(
        (F.col("id") ** 5).cast("long").alias("offset"), "id"
    )
    numbered_df = ranking.number_rows(
        sparse_df,
        ["offset"],
        ranking.compute_range_boundaries(sparse_df, "offset"),
        "number",
    )
    assert collect_sorted_rows(numbered_df, "id", "number") == [
        (n, n + 1) for n in range(5_000)
    ]


def test_exact_quantiles(skewed):
    probabilities = {"median": Fraction(1, 2), "high": Fraction(9, 10)}
    values_by_key: dict[int, list[int]] = {}
    for key, value in collect_sorted_rows(skewed, "key", "value"):
        values_by_key.setdefault(key, []).append(value)
    assert collect_sorted_rows(
        ranking.exact_quantiles(skewed, ["key"], "value", probabilities)
    ) == [
        (
            key,
            len(values),
            *(values[math.ceil(p * len(values)) - 1] for p in probabilities.values()),
        )
        for key, values in values_by_key.items()
    ]
