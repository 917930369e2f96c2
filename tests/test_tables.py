"""Tests for table storage, catalog registration and scratch directories."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from stridelake.schemas import (
    BIGINT,
    INT,
    STRING,
    SchemaMismatch,
    require_schema,
    make_schema,
)
from stridelake.sources import catalog, files, scratch
from stridelake.sources.journal import Journal
from stridelake.sources.lake import Lake
from stridelake.sources.tables import SHARDS
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    make_df,
    local_path,
    count_rows_in_files,
)

SCHEMA = make_schema(k=STRING, v=BIGINT)
LAYOUTS = {
    "snapshot": lambda lake: lake.snapshot("t", SCHEMA),
    "plain": lambda lake: lake.plain("t", SCHEMA),
    "partitioned plain": lambda lake: lake.plain("t", SCHEMA, ["k"]),
    "segmented": lambda lake: lake.growing("t", SCHEMA),
    "partitioned segments": lambda lake: lake.growing("t", SCHEMA, ["k"]),
    "sharded segments": lambda lake: lake.growing("t", SCHEMA, SHARDS),
}


@pytest.fixture(params=LAYOUTS)
def table(request, lake):
    return LAYOUTS[request.param](lake)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def assert_table_rows(lake, table, expected):
    assert_same_rows(table.read(), expected)
    assert_same_rows(lake.table(table.name).select(*SCHEMA.names), expected)


def refuse(*_):
    raise InterruptedError


def test_loads_are_idempotent_and_previous_versions_are_readable(
    spark, lake, table, rows
):
    assert table.read().collect() == []
    table.replace(rows(("gone", 0)))
    table.replace(rows(("it's a/b=c%20", 1), (None, 2), ("b", 3)), load="first")
    snapshot_df = table.read()
    for _ in range(2):
        table.patch(
            remove=make_df(spark, [(None,)], "k string"),
            add=rows(("b", 3)),
            load="second",
        )
    table.replace(rows(("ignored", 9)), load="first")
    assert_table_rows(lake, table, [("it's a/b=c%20", 1), ("b", 3), ("b", 3)])
    previous_rows = [("it's a/b=c%20", 1), (None, 2), ("b", 3)]
    assert_same_rows(table.read(before="second"), previous_rows)
    if table.layout != "plain":
        assert_same_rows(snapshot_df, previous_rows)


def test_superseded_rows_are_hidden_on_read_and_deleted_on_purge(
    spark, lake, table, rows
):
    table.append(rows(("a", 1), (None, 2), ("b", 3)))
    for key, value in [("a", 4), (None, 5), ("a", 6)]:
        table.supersede(
            make_df(spark, [(key,)], "k string"), rows((key, value)), f"load {value}"
        )
    table.append(rows(("a", 7)))
    expected = [("b", 3), (None, 5), ("a", 6), ("a", 7)]
    assert_table_rows(lake, table, expected)
    assert_same_rows(table.read(before="load 6"), [("b", 3), (None, 5), ("a", 4)])
    table.purge()
    table.vacuum()
    assert_table_rows(lake, table, expected)
    assert count_rows_in_files(get_parquet_mtimes(table.path)) == len(expected)


@pytest.mark.parametrize("partition_by", [(), ["k"]])
@pytest.mark.parametrize("moves", [3, 5])
def test_interrupted_plain_table_replace_does_not_mix_versions(
    spark, lake, rows, monkeypatch, partition_by, moves
):
    table = lake.plain("t", SCHEMA, partition_by)
    old_rows = [("a", 1), ("b", 2)]
    new_rows = [("b", 3), ("c", 4)]
    table.replace(rows(*old_rows))
    allowed_moves = iter(range(moves))
    move = files.move
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            files,
            "move",
            lambda *paths: (
                refuse() if next(allowed_moves, None) is None else move(*paths)
            ),
        )
        table.replace(rows(*new_rows), "load")
    assert not (local_path(table.path) / "_SUCCESS").exists()
    interrupted_mtimes = get_parquet_mtimes(table.path)
    other_lake = Lake(spark, f"{lake.database}_too", lake.root)
    other_lake.register_all()
    assert get_parquet_mtimes(table.path) == interrupted_mtimes
    for reader in (lake, other_lake):
        if partition_by:
            assert catalog.get_table_type(spark, reader.database, "t") is None
        else:
            assert sorted(reader.table("t").collect()) in (old_rows, new_rows)
    assert_same_rows(table.read(), new_rows)

    table.replace(rows(*new_rows), "load")
    assert_table_rows(lake, table, new_rows)
    assert_same_rows(spark.read.parquet(table.path).select("k", "v"), new_rows)
    assert (local_path(table.path) / "_SUCCESS").exists()


def test_failed_check_leaves_table_unchanged(lake, table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(InterruptedError):
        table.replace(rows(("b", 2)), check=refuse)
    assert_table_rows(lake, table, [("a", 1)])


def test_rerun_recovers_from_failure_before_catalog_update(
    lake, table, rows, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_publish", refuse)
        table.append(rows(("a", 1)), "load")
    lake.open("t").append(rows(("a", 1)), "load")
    assert_table_rows(lake, table, [("a", 1)])


def test_vacuum_removes_only_files_from_current_run(
    spark, lake, table, rows, monkeypatch
):
    table.replace(rows(("old", 1), ("kept", 2)))
    monkeypatch.setattr(files, "_made_in_this_run", set())
    unrelated_dir = local_path(table.path) / "notes"
    unrelated_dir.mkdir()
    mtimes_before = get_parquet_mtimes(table.path)
    table.append(rows(("new", 3), ("kept", 4)))
    table.patch(remove=make_df(spark, [("old",), ("new",)], "k string"))

    stale_dirs = [local_path(folder) for folder in table.vacuum()]
    assert (
        stale_dirs
        and unrelated_dir.exists()
        and Counter(mtimes_before.values())
        <= Counter(get_parquet_mtimes(table.path).values())
    )
    active_files = [
        str(path)
        for path in get_parquet_mtimes(table.path)
        if not any(folder in path.parents for folder in stale_dirs)
    ]
    assert_same_rows(spark.read.parquet(*active_files).select("v"), [(2,), (4,)])
    assert_table_rows(lake, table, [("kept", 2), ("kept", 4)])


def test_patch_rewrites_only_segments_with_deleted_rows(spark, lake, rows):
    table = lake.growing("t", SCHEMA, ["k"])
    table.append(rows(("a", 1), ("a", 2), ("b", 3)))
    table.append(rows(("a", 4)))
    folders_before = set(table.version().folders)
    table.patch(remove=make_df(spark, [(1,)], "v long"))
    assert len(folders_before - set(table.version().folders)) == 1
    version_before_noop = table.version()
    table.patch(remove=make_df(spark, [(99,)], "v long"))
    assert table.version() == version_before_noop


def test_snapshot_converts_to_segmented_table_without_rewrite(lake, rows):
    snapshot_files = lake.save("t", rows(("a", 1))).inputFiles()
    table = lake.growing("t", SCHEMA, SHARDS)
    table.append(rows(("b", 2)), "more")
    assert set(snapshot_files) < set(table.read().inputFiles())
    assert_table_rows(lake, table, [("a", 1), ("b", 2)])
    assert_same_rows(table.written_by("more"), [("b", 2)])


def test_new_reader_finds_all_journal_entries(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    for count in range(20):
        assert len(Journal(spark, str(tmp_path))) == count
        writer.append({"count": count})
    assert Journal(spark, str(tmp_path)).latest() == {"count": 19}


def test_register_all_adds_existing_tables_to_new_database(spark, tmp_path, rows):
    root = str(tmp_path / "lake with space")
    first_lake = Lake(spark, "first_catalog", root)
    first_lake.growing("grown", SCHEMA, ["k"]).append(rows(("a", 1)))
    first_lake.save("saved", rows(("b", 2)))
    second_lake = Lake(spark, "second_catalog", root)
    assert second_lake.register_all() == ["grown", "saved"]
    result_df = second_lake.sql(
        "SELECT * FROM grown UNION ALL SELECT * FROM saved WHERE v > :least", least=1
    )
    assert_same_rows(result_df, [("a", 1), ("b", 2)])
    assert spark.catalog.currentDatabase() == "default"


def test_sql_does_not_change_session_database(spark, lake):
    observed_databases = []
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            lambda: [lake.sql("SELECT current_database()").first()[0] for _ in range(5)]
        )
        while not future.done():
            observed_databases.append(spark.catalog.currentDatabase())
    assert set(future.result()) == {lake.database} and set(observed_databases) == {
        "default"
    }


def test_concurrent_writers_cannot_commit_same_version(lake, rows):
    table = lake.snapshot("t", SCHEMA)
    with pytest.raises(FileExistsError):
        table.replace(
            rows(("slow", 1)), check=lambda _: lake.save("t", rows(("quick", 2)))
        )
    assert_table_rows(lake, table, [("quick", 2)])


def test_save_does_not_overwrite_managed_table(spark, lake, rows):
    rows(("precious", 1)).write.saveAsTable(f"{lake.database}.t")
    with pytest.raises(ValueError, match="managed"):
        lake.save("t", rows(("a", 2)))
    assert_same_rows(lake.table("t"), [("precious", 1)])


def test_explicit_schema_overrides_catalog_schema(spark, lake, rows, tmp_path):
    data_dir = str(tmp_path / "some data")
    rows(("a", 1), ("b", 2)).write.parquet(data_dir)
    catalog.register_table(spark, lake.database, "t", data_dir, make_schema(k=STRING))
    assert catalog.read_table(spark, lake.database, "t").columns == ["k"]
    assert_same_rows(
        catalog.read_table(spark, lake.database, "t", SCHEMA.json(), where=""),
        [("a", 1), ("b", 2)],
    )
    assert_same_rows(
        catalog.read_table(
            spark, lake.database, "t", make_schema(V=BIGINT), where="v > 1"
        ),
        [(2,)],
    )


@pytest.mark.parametrize(
    ("actual", "message"),
    [
        (make_schema(k=STRING), "table t: column v is missing"),
        (make_schema(k=STRING, v=BIGINT, w=INT), "table t: column w is not pinned"),
        (make_schema(k=STRING, v=INT), "table t: column v is int, not bigint"),
        (make_schema(v=BIGINT, k=STRING), "table t: column v is out of place"),
    ],
)
def test_schema_mismatch_reports_table_and_column(actual, message):
    with pytest.raises(SchemaMismatch, match=message):
        require_schema("t", actual, SCHEMA)


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with scratch.materialized(spark.range(3).select(col("id") * 2)) as materialized_df:
        scratch_file = local_path(materialized_df.inputFiles()[0])
        assert (
            local_path(spark.conf.get("spark.checkpoint.dir")) in scratch_file.parents
        )
        assert_same_rows(materialized_df, [(0,), (2,), (4,)])
    assert not scratch_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark, "rows")


def test_remove_if_owned_skips_external_paths(spark, tmp_path):
    assert not files.remove_if_owned(spark, str(tmp_path))
    assert not files.remove_if_owned(
        spark, files.join(files.new_folder_path(str(tmp_path), "own"), "..")
    )
    assert tmp_path.exists()
