"""Landing data stored in a directory with one `<name>.parquet` dataset per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridelake.schemas import (
    BIGINT,
    CUSTOMER,
    LABELS,
    LINES,
    MOTION,
    TRAINER,
    extend_schema,
)
from stridelake.sources import catalog, files
from stridelake.sources.lake import Lake

# `landedat` is the arrival time of the row's source file.
LANDING_SCHEMAS = {
    "customer_landing": extend_schema(CUSTOMER, landedat=BIGINT),
    "customer_refresh": extend_schema(CUSTOMER, landedat=BIGINT),
    "accelerometer_landing": extend_schema(MOTION, landedat=BIGINT),
    "step_trainer_landing": extend_schema(TRAINER, landedat=BIGINT),
    "step_labels": LABELS,
    "landing_lines": LINES,
}

# 2024-03-15 UTC. The built-in queries use this for the initial/incremental load split and the train/test split.
CUTOFF = 1_710_460_800_000


def split_into_two_loads(df: DataFrame, cutoff: int) -> dict[str, DataFrame]:
    """Split `df` by arrival time into a "first" load (before `cutoff`) and a "second" load (at or after it)."""
    return {
        "first": df.filter(col("landedat") < cutoff),
        "second": df.filter(col("landedat") >= cutoff),
    }


@dataclass(frozen=True)
class LandingData:
    """Reads the landing tables in `folder` with explicit schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(LANDING_SCHEMAS[name]).parquet(self._path(name))

    def attach(self, lake: Lake, *names: str) -> Lake:
        """Register landing tables as external tables in the lake's database, without copying data."""
        for name in names:
            catalog.register_table(
                self.spark, lake.database, name, self._path(name), LANDING_SCHEMAS[name]
            )
        return lake

    @property
    def customers(self) -> DataFrame:
        """All ingested versions of each customer record."""
        return self.read("customer_landing")

    @property
    def export(self) -> DataFrame:
        """A later full export of the customer records."""
        return self.read("customer_refresh")

    @property
    def motion(self) -> DataFrame:
        """Accelerometer readings from customers' phones."""
        return self.read("accelerometer_landing")

    @property
    def trainer(self) -> DataFrame:
        """Distance readings from the step trainers."""
        return self.read("step_trainer_landing")

    @property
    def labels(self) -> DataFrame:
        """Manual labels indicating whether an accelerometer reading is a step."""
        return self.read("step_labels")

    @property
    def lines(self) -> DataFrame:
        """Raw JSON source files, one row per unparsed line."""
        return self.read("landing_lines")

    def _path(self, name: str) -> str:
        return files.join(self.folder, f"{name}.parquet")
