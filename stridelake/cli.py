"""Run the lake's jobs from a shell or a scheduler: python -m stridelake --database NAME --root FOLDER COMMAND."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stridelake.audits.tables import (
    check_zone_schemas,
    find_all_null_required_columns,
    row_counts,
)
from stridelake.consent.erasure import (
    compute_closed_account_ratio,
    erase_closed_accounts,
)
from stridelake.consent.exposure import audit_leaks
from stridelake.landing.ingest import ingest_feed
from stridelake.landing.json_tables import register_json_feeds
from stridelake.maintenance.compaction import TARGET_FILE_BYTES, compact
from stridelake.maintenance.zone_updates import refresh_zones, update_zones
from stridelake.plans.build import LANDING_TABLES, BuildRefused, build_lake, build_zones
from stridelake.plans.jobs import ZONE_JOBS, WriteOptions
from stridelake.ready_made import discover_queries
from stridelake.schemas import FEEDS, ZONE_SCHEMAS
from stridelake.session import build_session
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingData
from stridelake.sources.tables import StoredTable
from stridelake.streaming.jobs import STREAM_JOBS, start_job
from stridelake.streaming.landing import ingest_deliveries

# The exit status of a command that found something that a person has to act on.
EXIT_NEEDS_ATTENTION = 3


def _vacuum_and_print_superseded(tables: Iterable[StoredTable]) -> None:
    for table in tables:
        for folder in table.vacuum():
            print("superseded", folder)


def _ingest(lake: Lake, arguments: Namespace) -> None:
    """Load one feed's JSON files into its landing table."""
    ingest_feed(lake, arguments.landing_folder, FEEDS[arguments.feed])


def _job(lake: Lake, arguments: Namespace) -> None:
    """Run one of the five zone jobs."""
    options = dict(pair.split("=", 1) for pair in arguments.input) | (
        {"once": True} if arguments.once else {}
    )
    path = arguments.output_path or lake.path(arguments.table)
    if arguments.output_path:
        lake.note_output(arguments.table, path)
    ZONE_JOBS[arguments.table](
        lake.spark,
        lake.database,
        path,
        options=WriteOptions(arguments.partition_by),
        **options,
    )
    _vacuum_and_print_superseded([lake.find(arguments.table, path)])


def _build(lake: Lake, arguments: Namespace) -> int:
    """Build all zone tables, from JSON files if a landing folder is given and else from the landing tables."""
    try:
        if arguments.landing_folder:
            build_lake(
                lake.spark,
                lake.database,
                arguments.landing_folder,
                lake.root,
                arguments.build_id,
            )
        else:
            build_zones(lake, arguments.build_id)
    except BuildRefused as refusal:
        print(refusal)
        return EXIT_NEEDS_ATTENTION
    _vacuum_and_print_superseded(lake.stored_tables())
    return 0


def _update(lake: Lake, arguments: Namespace) -> None:
    """Update all zone tables, from new JSON files if a landing folder is given and else from new landing rows."""
    if arguments.landing_folder:
        load = ingest_deliveries(lake, arguments.landing_folder)
    else:
        load = update_zones(lake, arguments.landed_before)
    print(load or "nothing new has landed")


def _stream(lake: Lake, arguments: Namespace) -> None:
    """Keep one table current from delivered Parquet files, resuming where the last run stopped."""
    options = {
        name: vars(arguments)[name] for name in ("every", "disorder", "model_path")
    }
    given = {name: value for name, value in options.items() if value is not None}
    start_job(lake, arguments.table, arguments.inbox, **given).awaitTermination()


def _refresh(lake: Lake, arguments: Namespace) -> None:
    """Carry a full customer export through all zone tables."""
    changes = refresh_zones(
        lake, lake.spark.read.parquet(arguments.export), arguments.name
    )
    print(changes.count(), "training rows changed")
    _vacuum_and_print_superseded(map(lake.open, ZONE_SCHEMAS))


def _erase(lake: Lake, arguments: Namespace) -> int:
    """Erase the accounts that a full customer export no longer has, and list the folders left to purge."""
    export = lake.spark.read.parquet(arguments.export)
    share = compute_closed_account_ratio(lake.table("customer_landing"), export)
    if share > arguments.max_closed_share:
        print(
            f"nothing was erased: the export lacks {share:.0%} of the accounts, which is above --max-closed-share"
        )
        return EXIT_NEEDS_ATTENTION
    erasure = erase_closed_accounts(lake, export, arguments.name)
    erasure.report.show(truncate=False)
    for folder in erasure.folders_to_purge:
        print("purge", folder)
    return EXIT_NEEDS_ATTENTION if erasure.folders_to_purge else 0


def _compact(lake: Lake, arguments: Namespace) -> None:
    """Purge a table's superseded rows and merge its small files."""
    print(
        "compacted"
        if compact(lake.open(arguments.table), arguments.target_file_bytes)
        else "nothing to compact"
    )


def _unused(lake: Lake, arguments: Namespace) -> None:
    """List the folders that no recent version of any table uses, for the storage's retention job."""
    for table in lake.stored_tables():
        for folder in table.unused_folders(arguments.keep_versions):
            print(folder)


def _audit(lake: Lake, _: Namespace) -> int:
    """Check the stored zone tables' schemas, count their rows, and look for lost keys and rows without consent."""
    lost = find_all_null_required_columns(lake)
    for column in lost:
        print(column, "is null in every row")
    check_zone_schemas(lake).filter("all_null").show(truncate=False)
    row_counts(
        {name: lake.table(name) for name in [*LANDING_TABLES, *ZONE_SCHEMAS]}
    ).show(truncate=False)
    leaks = audit_leaks(lake, {"customer_landing": lake.table("customer_landing")})
    leaks.show(truncate=False)
    return (
        EXIT_NEEDS_ATTENTION
        if lost or not leaks.filter("leaked_rows > 0").isEmpty()
        else 0
    )


def _show_or_store(result: DataFrame, lake: Lake, arguments: Namespace) -> None:
    if arguments.save_as:
        lake.save(arguments.save_as, result)
    else:
        result.show(arguments.show, truncate=False)


def _sql(lake: Lake, arguments: Namespace) -> None:
    """Run a SQL statement over the lake's tables, and show or store its result."""
    _show_or_store(lake.sql(arguments.statement), lake, arguments)


def _query(lake: Lake, arguments: Namespace) -> None:
    """Run a ready-made query on a folder of landing tables, and show or store its result."""
    _show_or_store(
        discover_queries()[arguments.name](lake.spark, arguments.data_dir),
        lake,
        arguments,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stridelake", description=__doc__)
    parser.add_argument(
        "--database", required=True, help="the catalog database of the lake's tables"
    )
    parser.add_argument(
        "--root",
        required=True,
        help="the folder under which the lake's tables are stored",
    )
    parser.add_argument(
        "--landing-tables", help="a folder of Parquet landing tables to register first"
    )
    parser.add_argument(
        "--landing-json",
        help="a folder of JSON feeds to register in place as the landing tables",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Lake, Namespace], int | None]) -> ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    ingest = command(_ingest)
    ingest.add_argument("feed", choices=FEEDS)
    ingest.add_argument(
        "--landing-folder",
        required=True,
        help="holds one subfolder of JSON-lines files per feed",
    )

    job = command(_job)
    job.add_argument("table", choices=ZONE_JOBS)
    job.add_argument("--output-path", help="where to write, if not under the root")
    job.add_argument(
        "--input",
        action="append",
        default=[],
        metavar="USUAL=ACTUAL",
        help="read another table",
    )
    job.add_argument("--partition-by", nargs="*", default=[], metavar="COLUMN")
    job.add_argument(
        "--once",
        action="store_true",
        help="make no copies for shared serials (last two jobs)",
    )

    build = command(_build)
    build.add_argument(
        "--landing-folder", help="holds one subfolder of JSON-lines files per feed"
    )
    build.add_argument(
        "--build-id", help="give the same one again to resume a build that stopped"
    )

    update = command(_update).add_mutually_exclusive_group()
    update.add_argument(
        "--landing-folder", help="holds one subfolder of JSON-lines files per feed"
    )
    update.add_argument(
        "--landed-before",
        type=int,
        help="epoch milliseconds up to which the rows are complete",
    )

    stream = command(_stream)
    stream.add_argument("table", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="holds one subfolder of Parquet files per landing table",
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '15 minutes'",
    )
    stream.add_argument(
        "--disorder",
        type=int,
        help="for the training table: milliseconds a file may be out of turn",
    )
    stream.add_argument(
        "--model-path",
        help="for accelerometer_scored, which needs it: the saved step model",
    )

    refresh = command(_refresh)
    erase = command(_erase)
    erase.add_argument(
        "--max-closed-share",
        type=float,
        default=0.5,
        help="refuse an export that lacks more accounts",
    )
    for subparser in (refresh, erase):
        subparser.add_argument(
            "export", help="the Parquet file or folder of the export"
        )
        subparser.add_argument(
            "--name",
            required=True,
            help="give the same one again to finish a run that stopped",
        )

    compaction = command(_compact)
    compaction.add_argument("table")
    compaction.add_argument("--target-file-bytes", type=int, default=TARGET_FILE_BYTES)

    command(_unused).add_argument(
        "--keep-versions", type=int, default=2, help="how many versions count as recent"
    )
    command(_audit)

    sql, query = command(_sql), command(_query)
    sql.add_argument("statement")
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("data_dir", help="a folder of Parquet landing tables")
    for subparser in (sql, query):
        subparser.add_argument(
            "--save-as", metavar="TABLE", help="store the whole result as this table"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="how many rows to print",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("stridelake").setLevel(logging.INFO)
        spark = build_session()
    lake = Lake(spark, arguments.database, arguments.root)
    lake.register_all()
    if arguments.landing_tables:
        LandingData(spark, arguments.landing_tables).attach(lake, *LANDING_TABLES)
    if arguments.landing_json:
        register_json_feeds(lake, arguments.landing_json)
    return arguments.run(lake, arguments) or 0
