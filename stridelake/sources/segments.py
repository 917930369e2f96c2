"""Stored tables that support appends and segment-level rewrites."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from stridelake.operators.rows import empty_dataframe
from stridelake.schemas import STRING, extend_schema
from stridelake.sources import catalog, files
from stridelake.sources.tables import (
    SEGMENT,
    Check,
    StoredTable,
    SupersededKeys,
    TableVersion,
)

# The placeholder that Spark uses in folder names for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _segment_predicate(folders: Sequence[str]) -> str:
    return (
        f"{SEGMENT} IN ({', '.join(map(catalog.literal, folders))})"
        if folders
        else "false"
    )


def _superseded_predicate(keys: Sequence[str]) -> str:
    key_conditions = (
        f"stored.{name} <=> superseded.{name}" for name in map(catalog.quoted, keys)
    )
    return " AND ".join([*key_conditions, f"stored.{SEGMENT} < superseded._since"])


class SegmentedTable(StoredTable):
    """A table made of segments, each holding the rows of one write to one partition.

    `append` adds segments, `patch` rewrites only the segments with deleted rows, and `supersede` writes tombstones
    instead. Segments are partitions of the external table `<name>_segments`; `<name>` is a view over the current
    ones, so that readers switch between versions atomically.
    """

    layout = "segments"

    def supersede(
        self, keys_df: DataFrame, add: DataFrame | None = None, load: str | None = None
    ) -> None:
        """Soft-delete the stored rows that match `keys_df`, and insert `add`. Only `add` and tombstones are written.

        Readers exclude soft-deleted rows with an anti-join against the tombstones accumulated since the last `purge`.
        """
        base = self._unless_loaded(load)
        if base is None:
            return
        if not base.folders or keys_df.isEmpty():
            self.patch(add=add, load=load)
        elif base.superseded and base.superseded.keys != keys_df.columns:
            self.patch(keys_df, add, load)
        else:
            tombstones_df = keys_df.withColumn("_since", lit(self._next_write()))
            if base.superseded:
                tombstones_df = tombstones_df.unionByName(self._marks(base.superseded))
            folder = files.new_folder_path(self._at(""), self._next_write())
            tombstones_df.groupBy(*keys_df.columns).agg(
                F.max("_since").alias("_since")
            ).write.parquet(folder)
            new_folders = [] if add is None else self._write(self._laid_out(add))
            self._commit(
                base,
                [*base.folders, *new_folders],
                load,
                SupersededKeys(folder.rpartition("/")[2], keys_df.columns),
            )

    def drop_periods_before(self, min_period: int) -> None:
        """Drop the periods before `min_period` from a table that uses `partition_by_period`, without reading any rows."""
        base = self.version()
        periods = {segment: segment.rpartition("=")[2] for segment in base.folders}
        retained = [
            segment
            for segment, period in periods.items()
            if period == _NULL_PARTITION or int(period) >= min_period
        ]
        if len(retained) < len(base.folders):
            self._commit(base, retained, None, base.superseded)

    def _marks(self, superseded: SupersededKeys) -> DataFrame:
        schema = extend_schema(
            StructType([self.schema[key] for key in superseded.keys]), _since=STRING
        )
        return self.spark.read.schema(schema).parquet(self._at(superseded.folder))

    def _against_marks(
        self, superseded: SupersededKeys, folders: Sequence[str], how: str
    ) -> DataFrame:
        stored_df = self._scan(folders).alias("stored")
        tombstones_df = self._marks(superseded).alias("superseded")
        return stored_df.join(
            tombstones_df, expr(_superseded_predicate(superseded.keys)), how
        )

    def _visible(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        if version.superseded:
            return self._against_marks(version.superseded, folders, "left_anti")
        return self._scan(folders)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        self._add_to_catalog(folders)
        return self.spark.table(self._segments_table).filter(
            _segment_predicate(folders)
        )

    def _write(self, df: DataFrame, check: Check | None = None) -> list[str]:
        return self._partition_folders(self._write_folder(df, check))

    def _publish(self, version: TableVersion) -> None:
        self._add_to_catalog(version.folders)
        from_clause = f"{self._segments_table} AS stored"
        if superseded := version.superseded:
            tombstone_table = catalog.quoted("parquet", self._at(superseded.folder))
            from_clause += f" ANTI JOIN {tombstone_table} AS superseded ON {_superseded_predicate(superseded.keys)}"
        columns = ", ".join(map(catalog.quoted, self.schema.names))
        query = f"SELECT {columns} FROM {from_clause} WHERE {_segment_predicate(version.folders)}"
        catalog.register_view(self.spark, self.database, self.name, query)

    def _to_rewrite(
        self,
        base: TableVersion,
        remove: DataFrame | None,
        has_inserts: bool,
        predicate: Column | None,
    ) -> list[str]:
        affected_folders = super()._to_rewrite(base, remove, has_inserts, predicate)
        if remove is None or not base.superseded:
            return affected_folders
        soft_deleted_df = self._against_marks(
            base.superseded, base.folders, "left_semi"
        )
        return sorted(
            {
                *affected_folders,
                *(
                    row[SEGMENT]
                    for row in soft_deleted_df.select(SEGMENT).distinct().collect()
                ),
            }
        )

    @property
    def _segments_table(self) -> str:
        return catalog.quoted(self.database, f"{self.name}_segments")

    @cached_property
    def _in_catalog(self) -> set[str]:
        """The segments known to be registered as partitions of the external table, which is created on first access."""
        schema = extend_schema(
            self._with_partitions(empty_dataframe(self.spark, self.schema)).schema,
            **{SEGMENT: STRING},
        )
        partition_by = [*self.partition_by, SEGMENT]
        catalog.create_table(
            self.spark,
            self.database,
            f"{self.name}_segments",
            self.path,
            schema,
            partition_by,
        )
        return set()

    def _add_to_catalog(self, folders: Sequence[str]) -> None:
        missing = sorted(set(folders) - self._in_catalog)
        if missing:
            partition_clauses = (
                f"{self._spec(folder)} LOCATION {catalog.literal(self._at(folder))}"
                for folder in missing
            )
            self.spark.sql(
                f"ALTER TABLE {self._segments_table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
            self._in_catalog.update(missing)

    def _forget(self, removed_folders: set[str]) -> None:
        to_drop = [
            segment
            for segment in self._in_catalog
            if {segment, segment.partition("/")[0]} & removed_folders
        ]
        if to_drop:
            self.spark.sql(
                f"ALTER TABLE {self._segments_table} DROP IF EXISTS {', '.join(map(self._spec, to_drop))}"
            )
            self._in_catalog.difference_update(to_drop)

    def _spec(self, segment: str) -> str:
        values = [unquote(part.partition("=")[2]) for part in segment.split("/")[1:]]
        spec = ", ".join(
            f"{catalog.quoted(name)} = {catalog.literal(None if value == _NULL_PARTITION else value)}"
            for name, value in zip([*self.partition_by, SEGMENT], [*values, segment])
        )
        return f"PARTITION ({spec})"
