"""Tests for ingesting and profiling raw JSON lines. All malformed lines here are synthetic."""

import json
import random

import pytest

from stridelake.landing import crawl, deliveries, ingest, json_tables, parse, queries
from stridelake.plans.build import build_lake, build_zones
from stridelake.plans.queries import lake_build_from_json
from stridelake.schemas import FEEDS, MOTION_FEED, ZONE_SCHEMAS
from stridelake.sources import catalog
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingData
from stridelake.sql_definitions import load_sql_definition
from stridelake.streaming.queries import lake_update_from_json, stream_landing_ingest
from tests import line_rules
from tests.awkward import EDGE_CASE_LINES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_parquet_mtimes,
    make_df,
    local_path,
    read_rows,
    write_tables,
)


def make_raw_line_records(raw_lines, feed="accelerometer", path="a.json", landedat=0):
    return [
        {
            "filepath": path,
            "linenumber": line_number,
            "feed": feed,
            "rawline": line,
            "landedat": landedat,
        }
        for line_number, line in enumerate(raw_lines, start=1)
    ]


@pytest.fixture(scope="module")
def damaged_lines():
    """Lines fuzzed with one or two insertions, deletions or replacements, so most are borderline valid or invalid."""
    rng = random.Random(3)
    base_lines = [
        '{"user":"a@example.test","timeStamp":1706857601234,"x":0.06,"y":-9,"z":1.4e0,"note":null}',
        '{"sensorReadingTime": 17, "serialNumber": "s", "distanceFromObject": 999999999, "ok": true}',
        '{"email":"a","registrationDate":null,"lastUpdateDate":922337203685477580}{"phone":"1"}',
    ]
    tokens = [*'{}[]",:\\ \t-.e0159', "", "null", "}{", '""', "\x01", "é"]
    raw_lines = []
    for _ in range(3000):
        line = rng.choice(rng.choice([base_lines, EDGE_CASE_LINES[:44]]))
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(line))
            line = (
                line[:offset] + rng.choice(tokens) + line[offset + rng.randint(0, 1) :]
            )
        raw_lines.append(line)
    return [
        row
        for feed in FEEDS
        for row in make_raw_line_records(raw_lines, feed, f"{feed}.json")
    ]


@pytest.mark.parametrize("feed", FEEDS)
def test_ingest_keeps_exactly_the_valid_lines(spark, any_dir, feed):
    result_df = getattr(queries, f"{feed}_landing_ingest")(spark, any_dir)
    assert result_df.schema == FEEDS[feed].schema
    assert_same_rows(
        result_df, line_rules.records(read_rows(any_dir, "landing_lines"), FEEDS[feed])
    )


@pytest.mark.parametrize(
    ("query", "rule"),
    [
        (queries.landing_quarantine, line_rules.quarantine),
        (queries.landing_packed_line_split, line_rules.packed_objects),
        (queries.landing_schema_inference, line_rules.inferred_columns),
        (queries.landing_schema_drift, line_rules.drift),
        (stream_landing_ingest, line_rules.ledger),
    ],
)
def test_reports_match_reference_implementation(spark, any_dir, query, rule):
    assert_same_rows(query(spark, any_dir), rule(read_rows(any_dir, "landing_lines")))


def test_validation_matches_strict_parser_on_fuzzed_lines(spark, damaged_lines):
    lines_df = make_df(spark, damaged_lines, "landing_lines")
    validated_df = parse.validate_lines(lines_df)
    for candidates_df in (
        validated_df,
        parse.validate_lines(parse.get_suspect_lines(lines_df)),
    ):
        assert_same_rows(
            parse.get_rejected_lines(candidates_df),
            line_rules.quarantine(damaged_lines),
        )
    for feed in FEEDS.values():
        assert_same_rows(
            parse.get_valid_records(validated_df, feed),
            line_rules.records(damaged_lines, feed),
        )


def test_splitting_and_schema_inference_match_strict_parser_on_fuzzed_lines(
    spark, damaged_lines
):
    lines_df = make_df(spark, damaged_lines, "landing_lines")
    assert_same_rows(
        ingest.split_concatenated_lines(lines_df),
        line_rules.packed_objects(damaged_lines),
    )
    assert_same_rows(
        crawl.infer_columns(lines_df), line_rules.inferred_columns(damaged_lines)
    )
    assert_same_rows(
        crawl.detect_schema_drift(lines_df), line_rules.drift(damaged_lines)
    )


def test_very_long_lines_are_not_truncated(spark):
    long_user = "\\n{" * 200_000 + "end"
    raw_lines = [
        f'{{"user":"{long_user}"}}',
        '{"x":1}' * 5_000,
        "{" + '"x":1,' * 20_000 + '"x":2}',
        '{"a":"' + '\\"' * 200_000,
    ]
    rows = make_raw_line_records(raw_lines)
    validated_df = parse.validate_lines(make_df(spark, rows, "landing_lines"))
    assert_same_rows(
        parse.get_valid_records(validated_df, MOTION_FEED),
        line_rules.records(rows, MOTION_FEED),
    )
    assert_same_rows(
        parse.get_rejected_lines(validated_df).select("reason"),
        [("multiple_objects",), ("malformed",)],
    )
    assert (
        ingest.split_concatenated_lines(make_df(spark, rows, "landing_lines")).count()
        == 5_000
    )


def test_filtering_on_validation_result_does_not_reparse_lines(awkward):
    validated_df = parse.validate_lines(awkward.lines, [MOTION_FEED])

    def count_regexp_replaces(df):
        return (
            df._jdf.queryExecution()
            .optimizedPlan()
            .toJSON()
            .count("expressions.RegExpReplace")
        )

    assert count_regexp_replaces(
        parse.get_valid_records(validated_df, MOTION_FEED)
    ) <= count_regexp_replaces(validated_df)


def test_ingest_registers_external_table_quarantines_and_is_idempotent(
    spark, lake, tmp_path
):
    feed_dir = tmp_path / "accelerometer" / "2024"
    feed_dir.mkdir(parents=True)
    (feed_dir / "a.json").write_bytes(
        b'{"user":"a",\r"timeStamp":1}\r\n\n{"timestamp":"2"}\n{"x":1}{"x":2}'
    )
    for _ in range(2):
        assert_same_rows(
            ingest.ingest_feed(lake, str(tmp_path), MOTION_FEED),
            [("a", 1, None, None, None)],
        )
        rejected_df = lake.table("accelerometer_quarantine").select(
            "reason", "bad_keys"
        )
        assert_same_rows(
            rejected_df, [("wrong_type", "timestamp"), ("multiple_objects", None)]
        )
    assert (
        lake.table("accelerometer_quarantine").first().filepath.endswith("2024/a.json")
    )
    assert (
        catalog.describe_table(spark, lake.database, "accelerometer_landing")["type"]
        == "EXTERNAL"
    )


def test_archived_line_with_bom_is_rejected_even_at_start_of_file(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, landing_lines=make_raw_line_records(['\ufeff{"x":1}'])
    )
    assert queries.accelerometer_landing_ingest(spark, input_dir).isEmpty()


def test_quarantine_is_idempotent(lake, awkward):
    assert (
        ingest.quarantine_lines(lake, awkward.lines).count()
        == ingest.quarantine_lines(lake, awkward.lines).count()
    )


def test_recovered_objects_can_be_ingested(spark, lake):
    lines_df = make_df(
        spark, make_raw_line_records(['{"x":1}{"x":\n2}', '{"x":3}']), "landing_lines"
    )
    _, recovered_dir = ingest.recover_concatenated_lines(lake, lines_df)
    assert_same_rows(
        ingest.ingest_feed(lake, recovered_dir, MOTION_FEED).select("x"),
        [(1.0,), (2.0,)],
    )


def test_each_feed_gets_one_schema_proposal(spark, tmp_path):
    lines_df = make_df(
        spark,
        make_raw_line_records(['{"B":1,"a":"x"}'])
        + make_raw_line_records(['{"c":null}'], "weather"),
        "landing_lines",
    )
    proposals_dir = local_path(
        crawl.write_schema_proposals(crawl.infer_columns(lines_df), str(tmp_path))
    )
    (proposal_path,) = proposals_dir.glob("feed=accelerometer/*.json")
    columns = [json.loads(line) for line in proposal_path.read_text().splitlines()]
    assert [(column["column_name"], column["inferred_type"]) for column in columns] == [
        ("a", "string"),
        ("b", "bigint"),
    ]
    assert len(list(proposals_dir.glob("feed=weather/*.json"))) == 1


def test_statistics_are_stored_as_table_properties(spark, lake):
    lines_df = make_df(
        spark, make_raw_line_records(['{"user":"é"}', ""]), "landing_lines"
    )
    json_tables.register_json_feeds(
        lake, ingest.write_landing_folder(lines_df, lake.root)
    )
    deliveries.store_feed_statistics(lake, deliveries.feed_statistics(lines_df))
    assert catalog.describe_table(spark, lake.database, "accelerometer_landing")[
        "table_properties"
    ] == {
        "object_count": "1",
        "record_count": "1",
        "size_bytes": "15",
        "average_record_size": "15",
        "largest_file_bytes": "15",
    }
    assert (
        catalog.describe_table(spark, lake.database, "customer_landing")[
            "table_properties"
        ]["object_count"]
        == "0"
    )
    assert lake.table("accelerometer_landing").first().user_ == "é"


def test_json_table_drops_case_mismatched_keys_and_partially_parses_invalid_lines(
    spark, tmp_path
):
    rows = make_raw_line_records(
        [
            '{"user":"a","timestamp":1}',
            '{"user":"a","timeStamp":2}',
            '{"x":1}{"x":2}',
            "",
            "not json",
        ]
    )
    losses = queries.landing_json_table_losses(
        spark, write_tables(tmp_path, landing_lines=rows)
    ).collect()
    assert len(losses) == 18
    nonzero_counts = [
        row[1:] for row in losses if row.table_values or row.loaded_values
    ]
    assert_same_rows(
        nonzero_counts, [("user_", 2, 2, 0), ("timestamp_", 1, 2, 1), ("x", 1, 0, -1)]
    )


def test_json_queried_in_place_returns_valid_lines_and_picks_up_new_files(
    lake, awkward, awkward_dir
):
    landing_dir = ingest.write_landing_folder(awkward.lines, lake.root)
    json_tables.register_json_feeds(lake, landing_dir)
    for feed in FEEDS.values():
        assert lake.table(feed.table).dtypes == [
            (field.name, field.dataType.simpleString()) for field in feed.schema
        ]
        assert_same_rows(
            lake.table(feed.table),
            line_rules.records(read_rows(awkward_dir, "landing_lines"), feed),
        )
    new_batch_dir = local_path(landing_dir) / "accelerometer" / "later"
    new_batch_dir.mkdir()
    (new_batch_dir / "a.json").write_bytes(
        b'{"USER":"new",\r"timeStamp":4,"x":1,"y":1,"z":1}\n{"user":"new","timestamp":9}'
    )
    summary_df = json_tables.summarize_deliveries_by_key(lake)
    assert_same_rows(
        summary_df.filter("key_value = 'new'"), [("accelerometer", "new", 2, 1, 4, 9)]
    )
    assert not get_parquet_mtimes(lake.root)


def test_ingest_does_not_cache_and_statistics_do_not_copy_lines(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    assert queries.customer_landing_ingest(spark, awkward_dir).count()
    monkeypatch.setattr(type(spark.range(0).write), "text", None)
    assert queries.landing_table_statistics(spark, awkward_dir).count()


def build_over_json_in_place(spark, folder):
    lake = Lake.scratch(spark)
    json_tables.register_json_feeds(
        lake, ingest.write_landing_folder(LandingData(spark, folder).lines, lake.root)
    )
    build_zones(lake)
    return lake.table("machine_learning_curated")


@pytest.mark.parametrize(
    "query", [lake_build_from_json, lake_update_from_json, build_over_json_in_place]
)
def test_build_from_json_matches_reference_sql_over_valid_lines(
    spark, any_dir, tmp_path, query
):
    rows = read_rows(any_dir, "landing_lines")
    parsed_dir = write_tables(
        tmp_path,
        **{feed.table: line_rules.records(rows, feed) for feed in FEEDS.values()},
    )
    assert_matches_sql(
        query(spark, any_dir),
        load_sql_definition("plans", "machine_learning_curated"),
        parsed_dir,
    )


def test_build_from_json_is_idempotent(spark, lake, awkward):
    landing_dir = ingest.write_landing_folder(awkward.lines, lake.root)
    table_names = [
        *ZONE_SCHEMAS,
        *(f"{feed}_{suffix}" for feed in FEEDS for suffix in ("landing", "quarantine")),
    ]
    build_lake(spark, lake.database, landing_dir, lake.root)
    first_build_rows = {name: lake.table(name).collect() for name in table_names}
    build_lake(spark, lake.database, landing_dir, lake.root)
    for name in table_names:
        assert first_build_rows[name]
        assert_same_rows(lake.table(name), first_build_rows[name])
