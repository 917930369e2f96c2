"""A data lake, consisting of a catalog database and a root directory with one subdirectory per table."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridelake.sources import catalog, files
from stridelake.sources.journal import Journal
from stridelake.sources.plain import PlainTable
from stridelake.sources.scratch import scratch_folder
from stridelake.sources.segments import SegmentedTable
from stridelake.sources.tables import (
    WRITES,
    Partitioning,
    SnapshotTable,
    StoredTable,
    version_journal,
)

_LAYOUTS = {
    table_class.layout: table_class
    for table_class in (PlainTable, SnapshotTable, SegmentedTable)
}


class Lake:
    """Opens and creates tables stored under `root` and registered in `database`."""

    def __init__(self, spark: SparkSession, database: str, root: str) -> None:
        self.spark = spark
        self.database = database
        self.root = files.qualify_path(spark, root)
        catalog.ensure_database(spark, database, self.path("_database"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake with its own database. Its files are deleted when the application exits."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex[:12]}", scratch_folder(spark, "lake")
        )

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def table(self, name: str) -> DataFrame:
        """Read a table by its catalog name."""
        return catalog.read_table(self.spark, self.database, name)

    def find(self, name: str, path: str | None = None) -> StoredTable | None:
        """Return table `name` using the layout of its latest version, or None if no write has been committed."""
        path = path or self.path(name)
        record = version_journal(self.spark, path).latest()
        if record is None:
            return None
        table_class = _LAYOUTS[record["layout"]]
        schema = StructType.fromJson(record["schema"])
        return table_class(
            self.spark, self.database, name, path, schema, record["partition_by"]
        )

    def stored_tables(self) -> list[StoredTable]:
        """Return all committed tables under the root."""
        return [
            table
            for name in files.list_subfolders(self.spark, self.root)
            if (table := self.find(name))
        ]

    def note_output(self, name: str, path: str) -> None:
        """Record a table written outside the root, so sessions with no catalog entry for it can discover it."""
        Journal(self.spark, self.path("_outputs")).append(
            {"name": name, "path": files.qualify_path(self.spark, path)}
        )

    def catalog_paths(self) -> dict[str, str]:
        """Return the base path of each table in the database that has a catalog location, keyed by table name."""
        # A segmented table's view uses the path of its `_segments` table, unless a table has since replaced the view.
        locations = sorted(
            catalog.get_table_locations(self.spark, self.database).items(), reverse=True
        )
        return {
            name.removesuffix("_segments"): location.partition(f"/{WRITES}/")[0]
            for name, location in locations
        }

    def tables_elsewhere(self) -> list[StoredTable]:
        """Return the tables stored outside the root that are in the catalog or were recorded by `note_output`."""
        output_journal = Journal(self.spark, self.path("_outputs"))
        records = (
            output_journal.read(index + 1) for index in range(len(output_journal))
        )
        locations = {
            *self.catalog_paths().items(),
            *((record["name"], record["path"]) for record in records),
        }
        return [
            table
            for name, path in sorted(locations)
            if path != self.path(name) and (table := self.find(name, path))
        ]

    def open(self, name: str) -> StoredTable:
        """Return table `name`, raising `FileNotFoundError` if no write has been committed."""
        table = self.find(name)
        if table is None:
            raise FileNotFoundError(
                f"no finished table is stored under {self.path(name)}"
            )
        return table

    def plain(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> PlainTable:
        """Return a table that other engines can read as a standard Parquet directory."""
        return PlainTable(
            self.spark, self.database, name, self.path(name), schema, partition_by
        )

    def snapshot(self, name: str, schema: StructType) -> SnapshotTable:
        """Return a table that is fully overwritten on each write."""
        if isinstance(self.find(name), PlainTable):
            raise ValueError(
                f"{name} is published as a plain folder, whose readers would go on seeing the old rows"
            )
        return SnapshotTable(self.spark, self.database, name, self.path(name), schema)

    def growing(
        self, name: str, schema: StructType, partition_by: Partitioning = ()
    ) -> StoredTable:
        """Return a table for appends and updates. Existing tables keep their partitioning, and plain tables stay plain.

        An existing snapshot becomes the first segment, so appending does not rewrite it.
        """
        existing_table = self.find(name)
        if existing_table and not isinstance(existing_table, SnapshotTable):
            return existing_table
        if existing_table:
            schema, partition_by = existing_table.schema, ()
        return SegmentedTable(
            self.spark, self.database, name, self.path(name), schema, partition_by
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table `name` with `df`, register it, and read it back."""
        table = self.snapshot(name, df.schema)
        table.replace(df)
        return table.read()

    def register_all(self) -> list[str]:
        """Register all committed tables under the root and return their names."""
        tables = self.stored_tables()
        for table in tables:
            table.register()
        return [table.name for table in tables]

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run a SQL statement with the lake as the current database, binding `parameters` to `:name` markers."""
        # A cloned session has the same catalog and settings but isolates the database switch from other threads.
        session = copy.copy(self.spark)
        session._jsparkSession = self.spark._jsparkSession.cloneSession()
        session.sql(f"USE {catalog.quoted(self.database)}")
        return session.sql(statement, args=parameters)
