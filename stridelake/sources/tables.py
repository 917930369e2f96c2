"""Versioned Parquet tables that are safe to rewrite during concurrent reads and after a job failure.

Spark's built-in overwrite deletes a table before the new rows are written, and its append duplicates a retried load.
Here each write is staged in a new, hidden folder under the table's path. A single small journal record then commits
the table's list of folders, and the catalog is updated to point at them. Until that record exists the table is unchanged.

A write may carry a *load* name as an idempotency key. A table commits each name once, so reruns and replayed batches
are safe. Each table must have only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence, Set
from dataclasses import asdict, dataclass, field
from itertools import chain
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructType

from stridelake.operators.joins import anti_join_null_safe, semi_join_null_safe
from stridelake.operators.rows import empty_dataframe
from stridelake.schemas import require_schema
from stridelake.session import run_concurrently
from stridelake.sources import catalog, files
from stridelake.sources.journal import Journal

log = logging.getLogger(__name__)

# Validates the staged rows before they are visible to readers, and raises to abort the commit.
Check = Callable[[DataFrame], None]

# Either table columns, or a mapping from derived partition column names to their SQL expressions.
Partitioning = Sequence[str] | Mapping[str, str]

# The parent folder of a table's writes, their name prefix, and the column that identifies a row's folder.
WRITES = "_writes"
WRITE_PREFIX = "write-"
SEGMENT = "segment"

# Shards each write by Spark partition ID, which avoids a shuffle. An owner's rows are co-located, both in delivered
# files and after a join, so deleting them rewrites few shards.
SHARDS = {"shard": "spark_partition_id() % 256"}


def partition_by_period(timestamp_col: str, period_ms: int) -> Partitioning:
    """Return a partitioning that buckets `timestamp_col` into `period_ms` intervals, numbered in the column `period`."""
    return {"period": f"{timestamp_col} div {period_ms}"}


def isin_null_safe(column: str, values: Set[object]) -> Column:
    """Return a predicate that tests whether `column` is in `values`, which may include None."""
    in_values = col(column).isin(*(values - {None}))
    return (in_values | isnull(column)) if None in values else in_values


def batch_load(stream_id: str, batch_id: int) -> str:
    """Return a micro-batch's load name. Only the latest batch can be replayed, so tables do not track earlier ones."""
    return f"batch {batch_id} of stream {stream_id}"


def _load_source_key(load: str) -> str:
    return re.sub(r"\Abatch \d+ of stream ", "batches of stream ", load)


@dataclass(frozen=True)
class SupersededKeys:
    """A small tombstone table in `folder`, listing the values of `keys` whose older rows are soft-deleted."""

    folder: str
    keys: list[str]


@dataclass(frozen=True)
class TableVersion:
    """A table version: its data folders, and the version number at which each load was committed."""

    number: int = 0
    folders: Sequence[str] = ()
    loads: Mapping[str, int] = field(default_factory=dict)
    superseded: SupersededKeys | None = None

    def followed_by(
        self,
        folders: Sequence[str],
        load: str | None,
        superseded: SupersededKeys | None,
    ) -> TableVersion:
        """Return the next version, which consists of `folders` and records `load` as committed."""
        if load is None:
            return TableVersion(self.number + 1, folders, self.loads, superseded)
        other_loads = {
            name: number
            for name, number in self.loads.items()
            if _load_source_key(name) != _load_source_key(load)
        }
        return TableVersion(
            self.number + 1, folders, {**other_loads, load: self.number + 1}, superseded
        )


def version_journal(spark: SparkSession, path: str) -> Journal:
    """Return the version journal of the table at `path`. Each record includes the layout, schema and partitioning."""
    return Journal(spark, files.join(path, "_versions"))


class StoredTable(ABC):
    """A table with a fixed schema, stored under `path` and registered in the catalog as `database.name`.

    A writer may set `sorted_by` to sort the rows within each file, which enables data skipping on read.
    """

    layout: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        name: str,
        path: str,
        schema: StructType,
        partition_by: Partitioning = (),
    ) -> None:
        self.spark = spark
        self.database = database
        self.name = name
        self.path = files.qualify_path(spark, path)
        self.schema = schema
        if not isinstance(partition_by, Mapping):
            partition_by = {column: catalog.quoted(column) for column in partition_by}
        self.partition_by = dict(partition_by)
        self.sorted_by: Sequence[str] = ()
        self._journal = version_journal(spark, self.path)

    @property
    def is_partitioned_by_value(self) -> bool:
        """Whether a row's values determine its partition."""
        return self.partition_by not in ({}, SHARDS)

    def version(self, before: str | None = None) -> TableVersion:
        """Return the current version or, if the load `before` has been committed, the version preceding that load."""
        current = self._version_at(len(self._journal))
        return (
            self._version_at(current.loads[before] - 1)
            if before in current.loads
            else current
        )

    def has_load(self, load: str | None) -> bool:
        """Return whether a write with this load name has been committed."""
        return load in self.version().loads

    def read(
        self, predicate: Column | None = None, before: str | None = None
    ) -> DataFrame:
        """Read a snapshot of `version(before)`. The returned DataFrame never includes later writes."""
        version = self.version(before)
        df = self._visible(version, version.folders)
        return (df if predicate is None else df.filter(predicate)).select(
            *self.schema.names
        )

    def written_by(self, load: str) -> DataFrame:
        """Return the rows in the files written by `load`, both inserted and rewritten."""
        version_number = self.version().loads[load]
        folders = set(self._version_at(version_number).folders) - set(
            self._version_at(version_number - 1).folders
        )
        return self._scan(sorted(folders)).select(*self.schema.names)

    def stored_schema(self) -> StructType:
        """Return the actual schema of the table's files."""
        folders = self.version().folders
        if not folders:
            return self.schema
        file_schema = self._schema_in_files(folders)
        partition_cols = set(self.partition_by) - set(file_schema.names)
        return StructType(
            file_schema.fields
            + [column for column in self.schema if column.name in partition_cols]
        )

    def partitions_of(self, df: DataFrame) -> Column:
        """Return a predicate for `read` and `patch` that selects the partitions to which the rows of `df` belong."""
        predicate = lit(True)
        if not self.is_partitioned_by_value:
            return predicate
        partitions = (
            self._with_partitions(df).select(*self.partition_by).distinct().collect()
        )
        for name in self.partition_by:
            predicate &= isin_null_safe(
                name, {partition[name] for partition in partitions}
            )
        return predicate

    def replace(
        self, df: DataFrame, load: str | None = None, check: Check | None = None
    ) -> None:
        """Overwrite the table with `df`."""
        if base := self._unless_loaded(load):
            self._commit(base, self._write(self._laid_out(df), check), load)

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append `df` to the table."""
        self.patch(add=df, load=load)

    def patch(
        self,
        remove: DataFrame | None = None,
        add: DataFrame | None = None,
        load: str | None = None,
        predicate: Column | None = None,
    ) -> None:
        """Atomically delete the rows that match `remove` on all of its columns, and insert `add`.

        `predicate` prunes the scan for rows to delete, and must hold for all of them. A patch with `remove` also
        physically deletes any rows soft-deleted by `supersede`.
        """
        base = self._unless_loaded(load)
        if base is None:
            return
        affected_folders = self._to_rewrite(base, remove, add is not None, predicate)
        output_df = add
        if affected_folders:
            retained_df = self._visible(base, affected_folders).select(
                *self.schema.names
            )
            if remove is not None:
                retained_df = anti_join_null_safe(retained_df, remove)
            output_df = retained_df if add is None else retained_df.unionByName(add)
        new_folders = (
            [] if output_df is None else self._write(self._laid_out(output_df))
        )
        superseded = base.superseded if remove is None else None
        if (
            affected_folders
            or new_folders
            or load is not None
            or superseded != base.superseded
        ):
            self._commit(
                base,
                sorted(set(base.folders) - set(affected_folders)) + new_folders,
                load,
                superseded,
            )

    def supersede(
        self, keys_df: DataFrame, add: DataFrame | None = None, load: str | None = None
    ) -> None:
        """Like `patch`, but rows may be soft-deleted and remain in their files until `purge`."""
        self.patch(keys_df, add, load)

    def purge(self) -> bool:
        """Rewrite the folders with rows soft-deleted by `supersede`; return whether there were any tombstones."""
        superseded = self.version().superseded
        if superseded:
            self.patch(
                remove=empty_dataframe(self.spark, self.schema).select(*superseded.keys)
            )
        return bool(superseded)

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of a folder in the current version."""
        return files.parquet_usage(self.spark, self._at(folder))

    def rewrite(self, file_counts: Mapping[tuple[str, ...], int]) -> None:
        """Compact each group of folders into its target number of files, verifying that the row count is unchanged."""
        base = self.version()
        group_dfs = {
            folders: self._visible(base, folders).select(*self.schema.names)
            for folders in file_counts
        }

        def compact_group(folders: tuple[str, ...]) -> list[str]:
            def check_row_count(written_df: DataFrame) -> None:
                before = group_dfs[folders].count()
                after = written_df.count()
                if before != after:
                    raise RuntimeError(
                        f"rewriting {self.name} turned {before} rows into {after}"
                    )

            return self._write(
                self._with_partitions(
                    group_dfs[folders].coalesce(file_counts[folders])
                ),
                check_row_count,
            )

        new_folders = chain.from_iterable(
            run_concurrently(self.spark, compact_group, group_dfs)
        )
        self._commit(
            base,
            [*sorted(set(base.folders).difference(*group_dfs)), *new_folders],
            None,
            base.superseded,
        )

    def register(self) -> None:
        """Register the current version in the catalog, for example in a session with an empty catalog."""
        self.finish_publishing()

    def finish_publishing(self) -> None:
        """Complete the catalog update of a writer that was interrupted right after its commit. For writers only."""
        version = self.version()
        if version.number:
            self._publish(version)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the obsolete and orphaned folders: those not referenced by the latest `keep_versions` versions.

        An in-progress write looks orphaned, so call this only while the table has no other writer.
        """
        if keep_versions < 1:
            raise ValueError("the current version has to be kept")
        latest = len(self._journal)
        retained_versions = [
            self._version_at(number)
            for number in range(max(latest - keep_versions, 0) + 1, latest + 1)
        ]
        referenced = {
            folder for version in retained_versions for folder in version.folders
        }
        referenced |= {
            version.superseded.folder
            for version in retained_versions
            if version.superseded
        }
        partitioned_writes = {
            folder.partition("/")[0] for folder in referenced if "/" in folder
        }
        all_writes = set(files.list_subfolders(self.spark, self._at("")))
        partition_folders = {
            folder
            for write in partitioned_writes
            for folder in self._partition_folders(write)
        }
        return [
            self._at(folder)
            for folder in sorted(
                ((all_writes - partitioned_writes) | partition_folders) - referenced
            )
        ]

    def vacuum(self, keep_versions: int = 1) -> list[str]:
        """Delete the `unused_folders` written by this run. DataFrames that still read them will fail.

        Folders written by other runs are never deleted. They are returned for the storage retention job to handle.
        """
        unused = self.unused_folders(keep_versions)
        remaining = [
            folder for folder in unused if not files.remove_if_owned(self.spark, folder)
        ]
        self._forget(
            {
                folder.removeprefix(self._at(""))
                for folder in set(unused) - set(remaining)
            }
        )
        if remaining:
            log.warning(
                "%s has %d unused folders of other runs, such as %s",
                self.name,
                len(remaining),
                remaining[0],
            )
        return remaining

    def _at(self, folder: str) -> str:
        return files.join(self.path, WRITES, folder)

    def _version_at(self, version_number: int) -> TableVersion:
        if version_number == 0:
            return TableVersion()
        record = self._journal.read(version_number)
        superseded = record["superseded"] and SupersededKeys(**record["superseded"])
        return TableVersion(
            version_number, tuple(record["folders"]), record["loads"], superseded
        )

    def _unless_loaded(self, load: str | None) -> TableVersion | None:
        base = self.version()
        if load not in base.loads:
            return base
        # The run that committed this load may have been interrupted before it updated the catalog.
        self._publish(base)
        return None

    def _partition_folders(self, write_folder: str) -> list[str]:
        folders = [write_folder]
        for _ in self.partition_by:
            folders = [
                files.join(parent, name)
                for parent in folders
                for name in files.list_subfolders(self.spark, self._at(parent))
            ]
        return folders

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr(sql) for name, sql in self.partition_by.items()}
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        require_schema(self.name, df.schema, self.schema)
        output_df = self._with_partitions(df)
        # Rebalancing keeps the file count per partition low while still splitting large partitions across tasks.
        output_df = (
            output_df.hint("rebalance", *self.partition_by)
            if self.is_partitioned_by_value
            else output_df
        )
        return (
            output_df.sortWithinPartitions(*self.partition_by, *self.sorted_by)
            if self.sorted_by
            else output_df
        )

    def _next_write(self) -> str:
        """Return the folder name prefix for the next version. It sorts after those of all earlier versions."""
        return f"{WRITE_PREFIX}{len(self._journal) + 1:08d}"

    def _write_folder(self, df: DataFrame, check: Check | None) -> str:
        folder = files.new_folder_path(self._at(""), self._next_write())
        df.write.partitionBy(*self.partition_by).parquet(folder)
        if check:
            check(
                self.spark.read.schema(df.schema)
                .parquet(folder)
                .select(*self.schema.names)
            )
        return folder.rpartition("/")[2]

    def _commit(
        self,
        base: TableVersion,
        folders: Sequence[str],
        load: str | None,
        superseded: SupersededKeys | None = None,
    ) -> None:
        version = base.followed_by(folders, load, superseded)
        record = {
            "layout": self.layout,
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
        }
        self._journal.append(record | asdict(version), version.number)
        self._publish(version)

    def _schema_in_files(self, folders: Sequence[str]) -> StructType:
        return self.spark.read.parquet(*map(self._at, folders), mergeSchema=True).schema

    def _visible(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        """Return the rows in `folders` that are visible in `version`."""
        return self._scan(folders)

    def _to_rewrite(
        self,
        base: TableVersion,
        remove: DataFrame | None,
        has_inserts: bool,
        predicate: Column | None,
    ) -> list[str]:
        """Return the folders that a patch must rewrite."""
        if remove is None or not base.folders:
            return []
        stored_df = (
            self._scan(base.folders)
            if predicate is None
            else self._scan(base.folders).filter(predicate)
        )
        matched_df = semi_join_null_safe(stored_df, remove)
        if len(base.folders) == 1:
            return [] if matched_df.isEmpty() else list(base.folders)
        return [row[SEGMENT] for row in matched_df.select(SEGMENT).distinct().collect()]

    def _forget(self, removed_folders: set[str]) -> None:
        """Drop the catalog entries for deleted folders, if there are any."""

    @abstractmethod
    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read all rows in `folders`, with their partition columns and, for multi-folder layouts, their `SEGMENT`."""

    @abstractmethod
    def _write(self, df: DataFrame, check: Check | None = None) -> list[str]:
        """Stage `df` without making it visible to readers, and return the new folders."""

    @abstractmethod
    def _publish(self, version: TableVersion) -> None:
        """Point the table's catalog entry at `version`."""


class SnapshotTable(StoredTable):
    """An unpartitioned external table that is stored in a single folder and always rewritten in full."""

    layout = "snapshot"

    def adopt(self, folder: str) -> None:
        """Replace the table's contents by moving in the Parquet files that this run has just written to `folder`."""
        base = self.version()
        write_folder = files.new_folder_path(self._at(""), self._next_write())
        files.make_folder(self.spark, self._at(""))
        files.move(self.spark, folder, write_folder)
        self._commit(base, [write_folder.rpartition("/")[2]], None)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._at(folders[0]))

    def _write(self, df: DataFrame, check: Check | None = None) -> list[str]:
        return [self._write_folder(df, check)]

    def _publish(self, version: TableVersion) -> None:
        catalog.register_table(
            self.spark,
            self.database,
            self.name,
            self._at(version.folders[0]),
            self.schema,
        )

    def _to_rewrite(
        self,
        base: TableVersion,
        remove: DataFrame | None,
        has_inserts: bool,
        predicate: Column | None,
    ) -> list[str]:
        return (
            list(base.folders)
            if has_inserts
            else super()._to_rewrite(base, remove, has_inserts, predicate)
        )
