"""Locate tokenizer vocabulary files and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a vocabulary of a few megabytes, so that only the driver needs the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
