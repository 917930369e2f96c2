"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages except the last
return the `documents` schema. `run` writes each result to shared storage as Parquet and reads it back for the next
stage, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.llm.exact_dedup import drop_exact_duplicates
from stridelake.llm.jaccard_join import drop_near_duplicates
from stridelake.llm.queries import (
    read_table,
    fit_standard_chain,
    plan_standard_mix,
    build_standard_packing,
)
from stridelake.llm.toxicity import drop_toxic
from stridelake.sources.scratch import materialize, working_tables


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, fit_standard_chain(spark, sf_dir), reject=["toxic"])


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (word 5-gram Jaccard threshold of 0.8), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source has its target weight."""
    return plan_standard_mix(docs).documents(with_places=False)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents and split them into segments packed into 2,048-token sequences."""
    return build_standard_packing(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. The result is available until the application ends."""
    docs = read_table(spark, sf_dir)
    with working_tables() as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
