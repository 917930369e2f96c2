"""Tests for zone transformations on handcrafted data and for the jobs that write the zone tables."""

import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from stridelake.audits.tables import check_zone_schemas
from stridelake.plans import build, jobs, queries, zones
from stridelake.schemas import TRAINER, ZONE_SCHEMAS, SchemaMismatch
from stridelake.sources import catalog, files
from stridelake.sql_definitions import load_sql_definition, with_zone_ctes
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    customer,
    get_parquet_mtimes,
    make_df,
    local_path,
    get_executed_plan,
    read_rows,
    count_rows_in_files,
    run_sql,
    write_tables,
)


def get_trusted_serials_by_email(spark, *records):
    trusted_df = zones.trusted_customers(make_df(spark, records, "customer_landing"))
    return {row.email: row.serialnumber for row in trusted_df.collect()}


def test_trusted_customers_keeps_one_consenting_record_per_email(spark):
    assert get_trusted_serials_by_email(
        spark,
        customer("null date wins", "B", registered=None),
        customer("null date wins", "A", registered=5),
        customer("tie", "B"),
        customer("tie", "A"),
        customer("late consent", "A", consent=None, registered=1),
        customer("late consent", "B", registered=2),
        customer("zero", "A", consent=0),
        customer("only public", "A", consent=None, sharewithpublicasofdate=1),
        customer(None, "B"),
        customer(None, None),
    ) == {
        "null date wins": "B",
        "tie": "A",
        "late consent": "B",
        "zero": "A",
        None: None,
    }


def test_trusted_customers_is_idempotent_and_ignores_duplicates(awkward):
    trusted_df = zones.trusted_customers(awkward.customers)
    assert_same_rows(zones.trusted_customers(trusted_df), trusted_df)
    assert_same_rows(
        zones.trusted_customers(
            awkward.customers.union(awkward.customers).repartition(5)
        ),
        trusted_df,
    )


def test_shared_serial_fans_out_readings_unless_deduplicated(spark):
    records = [customer("p"), customer("q"), customer("r", "T"), customer(None, "U")]
    customers_df = make_df(spark, records, "customer_landing")
    accelerometer_df = make_df(
        spark,
        [("p", 10), ("q", 10), ("p", 11), ("r", 10), (None, 10)],
        "accelerometer_landing",
    )
    trainer_df = make_df(
        spark,
        [(10, "S"), (11, "S"), (10, "T"), (10, "U"), (10, None)],
        "step_trainer_landing",
    )
    curated_df = zones.curated_customers(
        zones.trusted_customers(customers_df), accelerometer_df
    )
    counts = []
    for deduplicate_serials in (False, True):
        trusted_df = zones.trusted_trainer_readings(
            trainer_df, curated_df, deduplicate_serials
        )
        counts.append(
            (
                trusted_df.count(),
                zones.matched_readings(
                    trusted_df, accelerometer_df, curated_df
                ).count(),
            )
        )
    assert counts == [(5, 7), (3, 4)]


def test_trusted_customers_pushes_filter_and_window_limit_below_single_shuffle(awkward):
    plan = get_executed_plan(zones.trusted_customers(awkward.customers))
    assert plan.count("Exchange") == 1
    assert "row_number(), 1, Partial" in plan
    assert "PushedFilters: [IsNotNull(sharewithresearchasofdate)]" in plan


def test_curated_customers_prunes_accelerometer_scan_to_user_column(awkward):
    assert "ReadSchema: struct<user_:string>" in get_executed_plan(
        zones.curated_customers(awkward.customers, awkward.motion)
    )


def test_job_accepts_custom_source_table_and_overwrites_output(
    spark, lake, awkward, tmp_path
):
    awkward.attach(lake, "customer_landing", "customer_refresh")
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    (output_dir / "unrelated.txt").write_text("kept")
    jobs.build_customer_trusted(spark, lake.database, str(output_dir))
    result_df = jobs.build_customer_trusted(
        spark, lake.database, str(output_dir), customer_landing="customer_refresh"
    )
    assert_same_rows(result_df, zones.trusted_customers(awkward.export))
    assert_same_rows(lake.table("customer_trusted"), result_df)
    metadata = catalog.describe_table(spark, lake.database, "customer_trusted")
    assert (
        metadata["type"],
        metadata["provider"],
        metadata.get("partition_columns"),
    ) == ("EXTERNAL", "parquet", None)
    assert local_path(metadata["location"]) == output_dir
    assert (output_dir / "unrelated.txt").exists()


def test_rerun_leaves_no_stale_rows_in_plain_table_folders(
    spark, awkward_dir, tmp_path
):
    readings = {
        name: read_rows(awkward_dir, name)
        for name in ("accelerometer_landing", "step_trainer_landing")
    }
    refreshed_dir = write_tables(
        tmp_path,
        customer_landing=read_rows(awkward_dir, "customer_refresh"),
        **readings,
    )
    expected = []
    for name in ZONE_SCHEMAS:
        columns, rows = run_sql(load_sql_definition("plans", name), refreshed_dir)
        expected.append((name, *map(",".join, zip(*columns)), len(rows)))
    crawl_df = queries.zone_folder_crawl(spark, awkward_dir)
    assert_same_rows(crawl_df, expected)
    root = crawl_df.inputFiles()[0].rsplit("/", 2)[0]
    assert count_rows_in_files(get_parquet_mtimes(root)) == sum(
        summary[-1] for summary in expected
    )


def test_rerun_hides_and_logs_stale_files_from_previous_run(
    spark, lake, awkward, tmp_path, monkeypatch, caplog
):
    awkward.attach(lake, "customer_landing", "customer_refresh")
    jobs.build_customer_trusted(spark, lake.database, str(tmp_path))
    monkeypatch.setattr(files, "_made_in_this_run", set())
    result_df = jobs.build_customer_trusted(
        spark, lake.database, str(tmp_path), customer_landing="customer_refresh"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path)), result_df)
    assert (
        pq.read_table(tmp_path).num_rows
        == result_df.count()
        < count_rows_in_files(get_parquet_mtimes(str(tmp_path)))
    )
    assert "customer_trusted has 1 unused folders of other runs" in caplog.text


def test_build_fails_when_required_column_is_all_null(spark, awkward, awkward_dir):
    lake = queries.build_scratch_lake(spark, awkward_dir)
    versions_before = {name: lake.open(name).version() for name in ZONE_SCHEMAS}
    lake.save(
        "accelerometer_landing",
        awkward.motion.withColumn("timestamp_", lit(None).cast("long")),
    )
    lake.save(
        "customer_landing",
        awkward.customers.withColumn("email", lit(None).cast("string")),
    )
    with pytest.raises(
        build.BuildRefused,
        match="customer_landing.email, accelerometer_landing.timestamp_",
    ):
        build.build_zones(lake)
    assert {name: lake.open(name).version() for name in ZONE_SCHEMAS} == versions_before


def test_jobs_match_reference_sql_with_salted_joins(spark, awkward_dir, salted):
    lake = queries.build_scratch_lake(spark, awkward_dir)
    for name in ZONE_SCHEMAS:
        assert_matches_sql(
            lake.table(name), load_sql_definition("plans", name), awkward_dir
        )


def test_job_writes_partitioned_output(spark, lake, awkward):
    awkward.attach(lake, "customer_landing")
    options = jobs.WriteOptions(partition_by=["sharewithfriendsasofdate"])
    result_df = jobs.build_customer_trusted(
        spark, lake.database, lake.path("customer_trusted"), options=options
    )
    assert_same_rows(result_df, zones.trusted_customers(awkward.customers))
    assert lake.sql("SHOW PARTITIONS customer_trusted").count() == 2


def test_interrupted_build_hides_uncommitted_table_and_resumes(
    spark, awkward_dir, caplog
):
    def raise_interrupted(_):
        raise InterruptedError

    lake = queries.create_scratch_lake(spark, awkward_dir)
    with pytest.raises(InterruptedError):
        build.build_zones(
            lake, "nightly", checks={"step_trainer_trusted": raise_interrupted}
        )
    interrupted_mtimes = get_parquet_mtimes(lake.root)
    assert get_parquet_mtimes(lake.path("step_trainer_trusted"))
    assert not spark.catalog.tableExists(f"{lake.database}.step_trainer_trusted")
    assert "step_trainer_trusted" not in lake.register_all()

    with caplog.at_level(logging.INFO, logger="stridelake"):
        build.build_zones(lake, "nightly")
    assert caplog.text.count("schema of") == 3
    for name in list(ZONE_SCHEMAS)[:3]:
        assert get_parquet_mtimes(lake.path(name)).items() <= interrupted_mtimes.items()
    for name in ZONE_SCHEMAS:
        assert_matches_sql(
            lake.table(name), load_sql_definition("plans", name), awkward_dir
        )


def test_adhoc_sql_resolves_all_tables_by_name(spark, any_dir):
    statement = with_zone_ctes(queries.STAGE_VERIFICATION_SQL)
    assert_matches_sql(queries.zone_adhoc_sql(spark, any_dir), statement, any_dir)


def test_schema_check_flags_all_null_columns_and_rejects_schema_drift(spark, tmp_path):
    readings = [("a", None, 1.0, 1.0, 1.0, 0), ("stranger", 1, 1.0, 1.0, 1.0, 0)]
    data_dir = write_tables(
        tmp_path, customer_landing=[customer("a")], accelerometer_landing=readings
    )
    lake = queries.build_scratch_lake(spark, data_dir)
    all_null_columns_df = check_zone_schemas(lake).filter(
        "all_null AND table_name NOT LIKE 'customer%'"
    )
    assert_same_rows(
        all_null_columns_df,
        [("accelerometer_trusted", "timestamp_", 1, "bigint", 1, True)],
    )

    table = lake.open("step_trainer_trusted")
    extra_column_df = make_df(spark, [(1, "S", 1)], TRAINER).selectExpr(
        "*", "1 AS battery"
    )
    extra_column_df.write.mode("append").parquet(table.path)
    with pytest.raises(SchemaMismatch, match="step_trainer_trusted: column battery"):
        check_zone_schemas(lake)


def test_skewed_serial_fan_out_is_distributed_across_tasks(spark):
    customer_counts = {
        "placeholder": 100 * zones.COPIES_IN_PLACE + 1,
        "at the limit": zones.COPIES_IN_PLACE,
        "own": 1,
    }
    serials = [
        serial for serial, count in customer_counts.items() for _ in range(count)
    ]
    curated_df = make_df(
        spark, [(serial,) for serial in serials], "serialnumber string"
    )
    trainer_df = make_df(
        spark,
        [(1, serial, 5, 0) for serial in [*customer_counts, "unknown", None]],
        "step_trainer_landing",
    )
    trusted_df = zones.trusted_trainer_readings(trainer_df.coalesce(1), curated_df)
    assert_same_rows(trusted_df, [(1, serial, 5) for serial in serials])
    task_row_counts = (
        trusted_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        max(row["count"] for row in task_row_counts)
        < customer_counts["placeholder"] / 3
    )
