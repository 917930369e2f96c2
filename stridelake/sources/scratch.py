"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from stridelake.sources import files

Store = Callable[[DataFrame], DataFrame]

_run_folders: dict[tuple[str, str], str] = {}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return "file:" + tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`. What is written there goes when the application ends."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if run_key not in _run_folders:
        _run_folders[run_key] = files.new_temporary_folder(
            spark, checkpoint_dir, "stridelake"
        )
    return files.new_folder_path(_run_folders[run_key], prefix)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space and read them back, so that they are computed only once.

    This truncates the lineage and gives Spark accurate size statistics for deciding whether to broadcast the result.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits. Continuously running jobs need this form."""
    folder = scratch_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_reload(rows, folder)
    finally:
        files.remove_if_owned(rows.sparkSession, folder)


@contextmanager
def working_tables() -> Iterator[Store]:
    """Yield a function like `materialize` for multi-step jobs. All its files are deleted when the block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))
