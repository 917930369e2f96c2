"""Tables stored as standard Parquet directories, which any engine can read without the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from stridelake.operators.rows import empty_dataframe, union_all
from stridelake.session import run_concurrently
from stridelake.sources import catalog, files
from stridelake.sources.tables import (
    SEGMENT,
    WRITE_PREFIX,
    Check,
    StoredTable,
    TableVersion,
)

_SUCCESS_MARKER = "_SUCCESS"
_FileMove = tuple[str, str]


def _parse_write_id(file_path: str) -> str:
    return file_path.rpartition("/")[2].partition(".")[0]


def _glob_for_writes(write_ids: Sequence[str]) -> str:
    return f"{{{','.join(write_ids)}}}.*"


class PlainTable(StoredTable):
    """A table whose current data files are stored directly in the table path or its partition directories.

    Publishing moves a committed write's files into the table path, prefixed with the write ID, and moves superseded
    files back to their write's hidden directory. Other files are left untouched. `_SUCCESS` is absent while files are
    being moved, and a rerun completes an interrupted publish. The catalog entry selects the files of a single version,
    so catalog readers switch versions atomically. Partitioned tables do not support this, so they are briefly
    unregistered when files are removed, to avoid exposing mixed versions. DataFrames planned before such a switch
    become invalid.
    """

    layout = "plain"

    def register(self) -> None:
        """Register the latest fully published version, if any. No files are moved, since a writer may be active."""
        version = self.version()
        to_publish, to_archive = (
            self._pending_moves(version) if version.number else ([], [])
        )
        if to_publish:
            version = self._version_at(version.number - 1)
            to_publish, to_archive = self._pending_moves(version)
        if version.number and not (to_publish or (to_archive and self.partition_by)):
            self._declare(version)

    def usage(self, folder: str) -> tuple[int, int]:
        return files.parquet_usage(self.spark, self.path, f"{folder}.")

    def _schema_in_files(self, folders: Sequence[str]) -> StructType:
        return self.spark.read.parquet(
            self.path, mergeSchema=True, pathGlobFilter="*.parquet"
        ).schema

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        published_df = self.spark.read.schema(self.schema).parquet(
            self.path, pathGlobFilter=_glob_for_writes(folders)
        )
        unpublished_dfs = (
            self.spark.read.schema(self.schema)
            .parquet(self._at(write_id))
            .withColumn(SEGMENT, lit(write_id))
            for write_id in folders
            if files.list_parquet_files(self.spark, self._at(write_id))
        )
        return union_all(
            [
                published_df.withColumn(
                    SEGMENT, substring_index("_metadata.file_name", ".", 1)
                ),
                *unpublished_dfs,
            ]
        )

    def _write(self, df: DataFrame, check: Check | None = None) -> list[str]:
        write_id = self._write_folder(df, check)
        return [write_id] if self._partition_folders(write_id) else []

    def _pending_moves(
        self, version: TableVersion
    ) -> tuple[list[_FileMove], list[_FileMove]]:
        """Return the file moves into and out of the table path that are needed to publish `version`."""
        to_publish, to_archive = [], []
        for write_id in version.folders:
            for file in files.list_parquet_files(self.spark, self._at(write_id)):
                *partition_dirs, name = file.split("/")
                to_publish.append(
                    (
                        self._at(f"{write_id}/{file}"),
                        files.join(self.path, *partition_dirs, f"{write_id}.{name}"),
                    )
                )
        for file in files.list_parquet_files(self.spark, self.path):
            if (write_id := _parse_write_id(file)).startswith(
                WRITE_PREFIX
            ) and write_id not in version.folders:
                to_archive.append(
                    (files.join(self.path, file), self._at(f"{write_id}/{file}"))
                )
        return to_publish, to_archive

    def _declare(self, version: TableVersion) -> None:
        file_glob = None if self.partition_by else _glob_for_writes(version.folders)
        partition_cols = list(self.partition_by)
        catalog.register_table(
            self.spark,
            self.database,
            self.name,
            self.path,
            self.schema,
            partition_cols,
            file_glob,
        )

    def _publish(self, version: TableVersion) -> None:
        to_publish, to_archive = self._pending_moves(version)
        marker = files.join(self.path, _SUCCESS_MARKER)
        marker_backup = self._at(_SUCCESS_MARKER)
        if (
            (to_publish or to_archive)
            and files.exists(self.spark, marker)
            and not files.exists(self.spark, marker_backup)
        ):
            files.move(self.spark, marker, marker_backup)
        if self.partition_by and to_archive:
            catalog.unregister_table(self.spark, self.database, self.name)
            to_publish = to_publish + to_archive
            to_archive = []
        self._move(to_publish)
        self._declare(version)
        self._move(to_archive)
        if not files.exists(self.spark, marker):
            if files.exists(self.spark, marker_backup):
                files.move(self.spark, marker_backup, marker)
            else:
                files.create_text_file(self.spark, marker, "")

    def _move(self, moves: Sequence[_FileMove]) -> None:
        for target_dir in {target.rpartition("/")[0] for _, target in moves}:
            files.make_folder(self.spark, target_dir)
        run_concurrently(self.spark, lambda move: files.move(self.spark, *move), moves)
