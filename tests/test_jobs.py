"""Batch job tests on real directories: the inputs read, and the state after reruns and failures.

All input lines, file names and credentials are synthetic.
"""

import json
import re

import pytest
from pyspark.sql import functions as F

from storylink.cli import main
from storylink.jobs import reading, rematch, serving
from storylink.plans.sql import expected_sql
from storylink.sources.archive import FILE_LINES_SCHEMA, Archive
from storylink.sources.database import Database
from storylink.sources.lines import read_folder, restore_files
from storylink.sources.tables import Table
from storylink.sources.topics import POSITION_COLUMNS, FolderTopic
from storylink.streaming.save import read_saved_matches
from tests.odd_archive import make_tsv_line
from tests.support import (
    read_archive_files,
    assert_equals_sql,
    build_command,
    crashing,
    day,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    write_files,
)


def event_line(event_id, date="20150831", url="http://a.example/1") -> str:
    return make_tsv_line(61, {0: event_id, 1: date, 6: '"COURT', 60: url}) + "\n"


def mention_line(event_id, url="http://x.example/9") -> str:
    return make_tsv_line(16, {0: event_id, 4: "x.example", 5: url}) + "\n"


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    event_files = {
        "20150831140000.export.csv": event_line(1),
        "20150831141500.export.csv": event_line(2),
        "20150901000000.export.csv": event_line(3),
    }
    mention_files = {
        "20150831140000.mentions.csv": mention_line(1),
        "20150901000000.mentions.csv": mention_line(1) + mention_line(3),
    }
    return write_files(tmp_path / "events", event_files), write_files(
        tmp_path / "mentions", mention_files
    )


def test_restored_and_plain_files_match_archived_lines(spark, odd_archive, tmp_path):
    archive = Archive(spark, odd_archive)
    plain_folder = write_files(tmp_path, read_archive_files(odd_archive, "post_lines"))
    expected = collect_sorted_rows(archive.post_lines, "file_name", "raw_line")
    assert collect_sorted_rows(read_folder(spark, plain_folder)) == expected
    assert (
        collect_sorted_rows(read_folder(spark, archive.restore_post_files()))
        == expected
    )


def test_restore_preserves_byte_order_marks_and_carriage_returns(spark, tmp_path):
    lines_df = make_df(
        spark, FILE_LINES_SCHEMA, [("a/b:c", 1, "\ufeff1"), ("a/b:c", 2, "x\ry\r")]
    )
    restored_df = read_folder(spark, restore_files(lines_df, str(tmp_path / "files")))
    assert collect_sorted_rows(
        restored_df.filter(F.col("raw_line") != "")
    ) == collect_sorted_rows(lines_df, "file_name", "raw_line")


@pytest.mark.parametrize(
    "merges_per_fold, stored_day", [(1, "2015-01-02"), (100, "2015-01-01")]
)
def test_event_date_change_leaves_no_stale_row(
    spark, folders, tmp_path, monkeypatch, merges_per_fold, stored_day
):
    monkeypatch.setattr(serving, "MERGES_PER_FOLD", merges_per_fold)
    target = str(tmp_path / "serving")
    for name, date in (("20150902000000", "20150101"), ("20150903000000", "20150102")):
        write_files(tmp_path / "events", {f"{name}.export.csv": event_line(1, date)})
        serving.merge_delivery(spark, *folders, target)
    for first_day in ("2015-01-01", "2015-01-02"):
        result_df = serving.look_up_url(
            spark, target, "http://a.example/1", day(first_day), day("2015-01-31")
        )
        assert collect_sorted_rows(
            result_df, "event_id", "event_date", "n_reports"
        ) == [(1, day("2015-01-02"), 2)]
        partition_files = [
            path for path in result_df.inputFiles() if "/journals/" not in path
        ]
        assert all(f"event_date={stored_day}" in path for path in partition_files)
    assert serving.read_serving_table(spark, target, [day("2015-01-01")]).isEmpty()


def test_late_mention_does_not_rewrite_partitions(spark, folders, tmp_path):
    target = tmp_path / "serving"
    serving.merge_delivery(spark, *folders, str(target))
    initial_files = set(target.rglob("*.parquet"))
    write_files(tmp_path / "mentions", {"20150903000000.mentions.csv": mention_line(2)})
    assert serving.merge_delivery(spark, *folders, str(target)) == 1
    merged_df = serving.read_serving_table(spark, str(target))
    assert collect_sorted_rows(merged_df, "event_id", "n_reports") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    written_df = spark.read.parquet(
        *map(str, set(target.rglob("*.parquet")) - initial_files)
    )
    assert collect_sorted_rows(written_df, "event_id", "file_name") == [
        (None, "20150903000000.mentions.csv"),
        (2, None),
    ]


def test_compaction_rewrites_only_affected_partitions_as_single_files(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(serving, "MERGES_PER_FOLD", 2)
    target = tmp_path / "serving"
    serving.merge_delivery(spark, *folders, str(target))
    august_files = serving.read_serving_table(spark, str(target)).inputFiles()
    for event_id in range(10, 14):
        delivery = {f"20150902{event_id}.export.csv": event_line(event_id, "20150902")}
        write_files(tmp_path / "events", delivery)
        serving.merge_delivery(spark, *folders, str(target))
    merged_df = serving.read_serving_table(spark, str(target))
    assert collect_sorted_rows(merged_df, "event_id") == [
        (1,),
        (2,),
        (3,),
        (10,),
        (11,),
        (12,),
        (13,),
    ]
    assert len(set(merged_df.inputFiles()) - set(august_files)) == 1
    assert not any(
        ".csv" in manifest.read_text() for manifest in target.rglob("*.json")
    )


def test_repeated_repair_is_noop(spark, odd_archive, tmp_path):
    archive = Archive(spark, odd_archive)
    path = str(tmp_path)
    rematch.store_live_matches(archive.posts, archive.events, path)
    rematch.repair_matches(archive.posts, archive.events, path)
    repaired_version = Table.open(spark, path).version
    rematch.repair_matches(archive.posts, archive.events, path)
    assert Table.open(spark, path).version == repaired_version
    assert set(collect_sorted_rows(rematch.read_matches(spark, path), "outcome")) == {
        ("kept",),
        ("recovered",),
        ("replaced",),
    }


@pytest.fixture
def database(spark) -> Database:
    """An embedded database, configured through the same JDBC settings as an external one."""
    url = Database.embedded(spark).options["url"]
    jdbc_options = {"url": url, "user": "reader", "password": "made-up-password"}
    with settings(
        spark,
        {f"spark.storylink.jdbc.{name}": value for name, value in jdbc_options.items()},
    ):
        yield Database.from_settings(spark)


def test_database_round_trip_preserves_values(spark, database):
    texts = [None, "", "a\tb ", 'o\'clock "é😀"', "long\t" * 50_000]
    records = [
        (2**63 - 1 - n, day(f"2015-08-1{n}"), text) for n, text in enumerate(texts)
    ]
    out_of_range_records = [(0, None, "no date"), (1, day("2015-08-15"), "too late")]
    database.append(
        make_df(
            spark,
            "id bigint, event_date date, note string",
            records + out_of_range_records,
        ),
        "notes",
    )
    result_df = database.read_days(
        spark, "notes", "event_date", day("2015-08-10"), day("2015-08-14")
    )
    assert collect_sorted_rows(result_df) == sorted(records)
    assert "*GreaterThanOrEqual(event_date" in get_physical_plan(result_df)
    assert "made-up-password" not in repr(database)


def test_partitioned_jdbc_read_on_string_ids_returns_all_rows(spark, database):
    ids = [
        (value,)
        for value in [None, "", "x", "7 ", "-5", "9" * 99, *map(str, range(100, 180))]
    ]
    database.append(make_df(spark, "eid string", ids), "ids")
    result_df = database.read_id_ranges(spark, "ids", "eid")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        make_df(spark, "eid string", ids)
    )
    assert len(set(collect_sorted_rows(result_df, F.spark_partition_id()))) == 8
    assert "Filter " not in get_physical_plan(result_df)


def test_database_errors_fail_the_job(spark, database):
    database.append(spark.range(1), "numbers")
    with pytest.raises(Exception, match="other"):
        database.append(spark.range(1).select(F.col("id").alias("other")), "numbers")


def test_pipeline_recovers_from_crash_in_each_stage(spark, odd_archive, tmp_path):
    inputs = {
        f"{kind}s_folder": write_files(
            tmp_path / kind, read_archive_files(odd_archive, f"{kind}_lines")
        )
        for kind in ("event", "mention", "post")
    }
    outputs = ("serving_table", "posts_topic", "results_topic", "target", "checkpoint")
    trace_command = build_command(
        "trace", **inputs, **{name: tmp_path / name for name in outputs}
    )
    for injected_failure in (
        crashing(Table, "replace", after=True),
        crashing(FolderTopic, "publish", after=True),
        crashing(FolderTopic, "publish", after=True, on_call=2),
        crashing(Table, "append", after=True),
    ):
        with injected_failure:
            main(trace_command)
    main(trace_command)
    main(trace_command)
    saved_df = read_saved_matches(spark, str(tmp_path / "target")).drop(
        *POSITION_COLUMNS, "urls"
    )
    assert_equals_sql(saved_df, odd_archive, expected_sql("trace_posts_from_files"))


def test_cli_merges_looks_up_and_exports(spark, folders, database, tmp_path, capsys):
    table_path = tmp_path / "serving"
    main(
        build_command(
            "merge-delivery",
            events_folder=folders[0],
            mentions_folder=folders[1],
            target=table_path,
        )
    )
    date_range = {"first_day": "2015-08-31", "last_day": "2015-08-31"}
    main(
        build_command(
            "look-up", path=table_path, url="http://a.example/1", **date_range
        )
    )
    assert capsys.readouterr().out.count("RECORD") == 3
    main(
        build_command(
            "export-serving-table", serving_table=table_path, database_table="serving"
        )
    )
    assert database.read(spark, "serving").count() == 3
    main(
        build_command(
            "look-up-exported",
            database_table="serving",
            url="http://a.example/1",
            **date_range,
        )
    )
    assert capsys.readouterr().out.count("RECORD") == 3


def test_database_lookup_is_exact_and_uses_predicate_pushdown(spark, database):
    urls = [
        "http://a.example/" + suffix
        for suffix in ["", "x", "X", "x ", "x/y", "_", "%", "o'k\\"]
    ]
    dates = [day(f"2015-08-0{n}") for n in (1, 2, 3)]
    records = [
        (10 * n + date.day, date, url) for n, url in enumerate(urls) for date in dates
    ]
    database.append(
        make_df(spark, "event_id bigint, event_date date, url string", records), "urls"
    )
    for n, url in enumerate(urls):
        result_df = reading.look_up_exported_url(spark, "urls", url, *dates[:2])
        assert [row.event_id for row in result_df.collect()] == [10 * n + 2, 10 * n + 1]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "*StringStartsWith(url" in get_physical_plan(result_df)


def test_read_commands_show_pipeline_output(
    spark, folders, tmp_path, capsys, monkeypatch
):
    write_files(
        tmp_path / "events", {"20150902000000.export.csv": event_line(4, url="other")}
    )
    posts = [
        {
            "created_at": "Tue Sep 01 09:00:00 +0000 2015",
            "full_text": f"post {index}",
            "entities": {"urls": [{"expanded_url": url}]},
        }
        for index, url in enumerate(
            ["http://a.example/1", "other", "http://a.example/1", "none"]
        )
    ]
    posts_folder = write_files(
        tmp_path / "posts", {"p.jsonl": "\n".join(map(json.dumps, posts))}
    )
    inputs = dict(
        events_folder=folders[0], mentions_folder=folders[1], posts_folder=posts_folder
    )
    output_names = (
        "serving_table",
        "posts_topic",
        "results_topic",
        "target",
        "checkpoint",
    )
    outputs = {name: tmp_path / name for name in output_names}
    main(build_command("trace", **inputs, **outputs))

    def get_printed_values(command: str, column: str, **options) -> list[str]:
        main(build_command(command, **options))
        return sorted(
            re.findall(rf"(?m)^ {column} *\| (.*?) *$", capsys.readouterr().out)
        )

    saved_path = outputs["target"]
    monkeypatch.setattr(reading, "PAGE_SIZE", 2)
    assert (
        len(
            get_printed_values(
                "preview-posts", "text", posts_topic=outputs["posts_topic"]
            )
        )
        == 4
    )
    results_topic = outputs["results_topic"]
    assert (
        len(
            get_printed_values(
                "preview-results", "url", results_topic=results_topic, count=2
            )
        )
        == 2
    )
    assert get_printed_values("timeline", "seq_no", saved=saved_path, page=2) == ["3"]
    assert get_printed_values("event-detail", "text", saved=saved_path, event_id=1) == [
        "post 0",
        "post 2",
    ]
    source_urls = get_printed_values(
        "event-sources", "source_url", saved=saved_path, event_id=1
    )
    assert source_urls == ["http://x.example/9"] * 4
    assert "EqualTo(event_id,4)" in get_physical_plan(
        reading.event_detail(spark, str(saved_path), 4)
    )
