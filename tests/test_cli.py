"""End-to-end CLI tests, from JSON ingestion to auditing the data lake."""

import json
import re
import uuid

import pytest

from stridelake import cli
from stridelake.schemas import FEEDS, ZONE_SCHEMAS
from stridelake.sources import files
from tests.support import customer, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that uses a new database per command to simulate a fresh process with an empty catalog."""
    root_args = ["--root", str(tmp_path / "lake")]
    return lambda *command: cli.main(
        ["--database", f"cli_{uuid.uuid4().hex}", *root_args, *command], spark
    )


def test_build_query_audit_and_erase(run, tmp_path, capsys, monkeypatch):
    feeds = {
        "customer": [
            {"email": email, "serialNumber": "S", "shareWithResearchAsOfDate": 1}
            for email in "ab"
        ],
        "accelerometer": [{"user": "a", "timeStamp": 1}, {"user": "b", "timeStamp": 2}],
        "step_trainer": [{"serialNumber": "S", "sensorReadingTime": 1}],
    }
    for feed, records in feeds.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "delivery.json").write_text(
            "\n".join(map(json.dumps, records))
        )

    def query_training_row_count():
        capsys.readouterr()
        run(
            "sql", "SELECT concat('rows=', count(*)) AS n FROM machine_learning_curated"
        )
        return capsys.readouterr().out

    assert run("build", "--landing-folder", str(tmp_path)) == 0
    assert "rows=2" in query_training_row_count()
    assert run("job", "machine_learning_curated", "--once") == 0
    assert "rows=1" in query_training_row_count()
    run("unused", "--keep-versions", "1")
    assert capsys.readouterr().out == ""
    assert run("audit") == 0

    export_dir = write_tables(tmp_path / "export", customer_refresh=[customer("b")])
    erase_args = ["erase", f"{export_dir}/customer_refresh.parquet", "--name", "april"]
    assert run(*erase_args, "--max-closed-share", "0.4") == cli.EXIT_NEEDS_ATTENTION
    assert "rows=1" in query_training_row_count()
    assert run(*erase_args) == 0
    assert "rows=0" in query_training_row_count()

    (tmp_path / "customer" / "delivery.json").write_text('{"email":"b"}')
    run("ingest", "customer", "--landing-folder", str(tmp_path))
    assert run("audit") == cli.EXIT_NEEDS_ATTENTION
    report = capsys.readouterr().out
    assert "customer_landing.sharewithresearchasofdate is null in every row" in report
    assert re.search(r"\|customer_trusted +\|customer_landing\|1 +\|1 +\|1 ", report)
    assert run("build") == cli.EXIT_NEEDS_ATTENTION
    assert "nothing was built" in capsys.readouterr().out

    monkeypatch.setattr(files, "_made_in_this_run", set())
    run("job", "customer_trusted")
    (superseded_line,) = capsys.readouterr().out.splitlines()
    assert re.fullmatch(
        "superseded .*/customer_trusted/_writes/write-.*", superseded_line
    )


def test_update_compact_and_refresh(run, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        customer_landing=[customer("a")],
        customer_refresh=[customer("a", consent=None)],
        accelerometer_landing=[("a", 1, 0.0, 0.0, 0.0, 0), ("a", 2, 0.0, 0.0, 0.0, 9)],
        step_trainer_landing=[(2, "S", 0, 0)],
    )
    run("--landing-tables", data_dir, "update", "--landed-before", "5")
    run("--landing-tables", data_dir, "update")
    run("--landing-tables", data_dir, "update")
    run("compact", "accelerometer_trusted")
    run(
        "--landing-tables",
        data_dir,
        "refresh",
        f"{data_dir}/customer_refresh.parquet",
        "--name",
        "april",
    )
    assert capsys.readouterr().out.splitlines() == [
        "landed before 5/5/5",
        "landed before 5/10/5",
        "nothing new has landed",
        "compacted",
        "1 training rows changed",
    ]


def test_update_ingests_each_json_file_once(run, tmp_path, capsys):
    for feed in FEEDS:
        (tmp_path / feed).mkdir()
    run("update", "--landing-folder", str(tmp_path))
    (tmp_path / "customer" / "delivery.json").write_text(
        '{"email":"a","shareWithResearchAsOfDate":1}'
    )
    for _ in range(2):
        run("update", "--landing-folder", str(tmp_path))
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "nothing",
        "landed",
        "nothing",
    ]
    run(
        "sql",
        "SELECT concat('rows=', count(*)) AS n FROM customer_landing JOIN customer_trusted USING (email)",
    )
    assert "rows=1" in capsys.readouterr().out


def test_streams_propagate_rows_to_downstream_zones(run, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    write_tables(
        inbox,
        customer_landing=[customer("a")],
        accelerometer_landing=[
            ("a", 2, 0.0, 0.0, 0.0, 9),
            ("stranger", 2, 0.0, 0.0, 0.0, 9),
        ],
        step_trainer_landing=[(2, "S", 0, 0)],
    )
    for table_dir in list(inbox.iterdir()):
        table_dir.rename(table_dir.with_suffix(""))
    for table in ZONE_SCHEMAS:
        run("stream", table, "--inbox", str(inbox))
        run("sql", f"SELECT concat('rows=', count(*)) AS n FROM {table}")
        assert "rows=1" in capsys.readouterr().out


def test_saves_predefined_query_result_as_table(run, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        customer_landing=[customer("twice"), customer("twice"), customer("once")],
    )
    run("query", "duplicate_email_report", data_dir, "--save-as", "duplicates")
    run("sql", "SELECT concat_ws(',', collect_list(email)) FROM duplicates")
    assert "|twice " in capsys.readouterr().out
