"""Tests that jobs run from the CLI match the expected SQL results of their plans."""

import pytest

from storylink.cli import COMMANDS, main
from storylink.jobs.rematch import read_matches
from storylink.plans.sql import expected_sql
from storylink.streaming.activity import read_trending_links
from storylink.streaming.alerts import read_alerts
from storylink.streaming.consumers import Consumer
from storylink.streaming.live_matching import read_live_matches, read_waiting_matches
from tests.support import assert_equals_sql, build_command


@pytest.mark.parametrize("name", COMMANDS)
def test_command_reports_missing_required_options(name, capsys):
    with pytest.raises(SystemExit):
        main([name])
    assert "the following arguments are required: --" in capsys.readouterr().err


def test_runs_plan(spark, odd_archive, tmp_path):
    main(
        build_command(
            "run",
            plan="match_funnel",
            archive_dir=odd_archive,
            output=tmp_path / "funnel",
        )
    )
    assert_equals_sql(
        spark.read.parquet(str(tmp_path / "funnel")),
        odd_archive,
        expected_sql("match_funnel"),
    )


def test_stores_and_repairs_matches(spark, odd_archive, tmp_path):
    main(build_command("store-live-matches", archive_dir=odd_archive, target=tmp_path))
    main(build_command("repair-matches", archive_dir=odd_archive, path=tmp_path))
    repaired_df = read_matches(spark, str(tmp_path))
    assert_equals_sql(repaired_df, odd_archive, expected_sql("rematch_late_events"))


def test_matches_against_event_store(spark, odd_archive, tmp_path):
    event_store = tmp_path / "events"
    target = str(tmp_path / "target")
    inputs = {
        "posts_topic": f"{odd_archive}/post_topic.parquet",
        "event_store": event_store,
    }
    main(
        build_command("store-events", archive_dir=odd_archive, event_store=event_store)
    )
    main(
        build_command(
            "match-live", **inputs, target=target, checkpoint=tmp_path / "checkpoint"
        )
    )
    live_matches_df = read_live_matches(spark, target)
    assert_equals_sql(
        live_matches_df, odd_archive, expected_sql("stream_enrich_live_catalog")
    )

    main([*build_command("consume", **inputs, folder=tmp_path), "--name=fresh"])
    consumer_sql = (
        f"SELECT * FROM ({expected_sql('stream_resume')}) WHERE consumer = 'fresh'"
    )
    assert_equals_sql(
        Consumer(spark, str(tmp_path), "fresh").matches(), odd_archive, consumer_sql
    )
