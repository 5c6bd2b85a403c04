"""Test column pruning and shuffles in the physical plans of the main queries."""

import re

import pytest

from storylink.operators.catalog import rollup_mentions, serving_table
from storylink.operators.matching import match_posts
from storylink.scratch import materialize
from storylink.sources.archive import Archive
from tests.support import get_physical_plan


def test_rollup_shuffles_once_and_prunes_unused_list_aggregations(spark, odd_archive):
    rollup = rollup_mentions(Archive(spark, odd_archive).mentions)
    assert get_physical_plan(rollup).count("Exchange") == 1
    assert "collect_" not in get_physical_plan(
        rollup.select("event_id", "coverage_minutes")
    )


def test_mention_urls_are_shuffled_by_event_id_not_link(
    spark, odd_archive, as_if_large
):
    archive = Archive(spark, odd_archive)
    catalog = materialize(serving_table(archive.events, archive.mentions), "catalog")
    query_execution = match_posts(archive.posts, catalog)._jdf.queryExecution()
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )
    shuffles = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", formatted_plan)
    [shuffle_keys] = [keys for columns, keys in shuffles if "mention_urls" in columns]
    assert "event_id" in shuffle_keys and "link" not in shuffle_keys
