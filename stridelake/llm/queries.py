"""Predefined queries over a directory of Parquet tables: `documents`, `labels` and `pages`.

Each query applies one operator to a whole table and reports on every row, replacing large outputs with digests.
"""

from __future__ import annotations

from importlib import resources
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from stridelake.llm import secret_scan
from stridelake.llm.exact_dedup import mark_exact_duplicates
from stridelake.llm.jaccard_join import jaccard_join
from stridelake.llm.license_scan import scan_licenses
from stridelake.llm.main_text import extract_main_text, fit_block_classifier
from stridelake.llm.mixing import MixPlan, plan_mix
from stridelake.llm.packing import pack_documents
from stridelake.llm.search import build_index, search_top_k
from stridelake.llm.toxicity import ClassifierChain, fit_chain, score_toxicity
from stridelake.llm.vocabularies import vocabulary_path
from stridelake.sources import files

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_INTERVAL = 50
BASE_SECRET_KINDS = (
    secret_scan.ASSIGNMENT.kind,
    secret_scan.ACCESS_KEY.kind,
    secret_scan.HEX_STRING.kind,
)
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")

# The equivalent of `exact_duplicates` in plain DuckDB SQL.
EXACT_DUPLICATES_SQL = (
    resources.files(__package__)
    .joinpath("sql", "exact_duplicates.sql")
    .read_text(encoding="utf-8")
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with at most two epochs per source and source weights cycling 5, 2, 1."""
    return plan_mix(
        docs,
        lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources))),
        scale=1.5,
        max_epochs=2,
    )


def build_standard_packing(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences with separator id 1, and add the CRC-32 of each piece's token ids."""
    pieces = pack_documents(
        docs, vocabulary_path("word_bpe_49k.json", tokenizer_dir), separator_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def fit_standard_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the two labelled categories: first junk, then toxic."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - col("quality")).alias("junk"), "toxic"
    )
    return fit_chain(read_table(spark, data_dir), labels, ["junk", "toxic"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return plan_standard_mix(read_table(spark, data_dir)).report()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as the one to keep."""
    digest = sha2(coalesce(col("text").cast("string"), lit("")), 256)
    return mark_exact_duplicates(
        read_table(spark, data_dir), "largest", carry={"text_sha256": digest}
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return build_standard_packing(read_table(spark, data_dir)).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the probability from each classifier in the chain."""
    scores = score_toxicity(
        read_table(spark, data_dir),
        fit_standard_chain(spark, data_dir),
        reject=["toxic"],
    )
    return scores.select(
        "doc_id",
        col("rejected").alias("toxic"),
        "toxic_probability",
        "junk_probability",
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 hits for the full text of each document whose id is a multiple of 50."""
    docs = read_table(spark, data_dir)
    queries = docs.filter(col("doc_id") % QUERY_ID_INTERVAL == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search_top_k(build_index(docs), queries)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        sort_array(spans),
        lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner.

    `spans` lists every assignment, access key and hex string, plus a "live" span for each value of any kind that
    looks like a single owner's real credential.
    """
    kinds = array(*map(lit, [*BASE_SECRET_KINDS, secret_scan.LIVE]))

    def build_span(kind: Column, start: Column, end: Column) -> Column:
        order = array_position(kinds, kind)
        return struct(
            start.alias("start"),
            order.alias("order"),
            end.alias("end"),
            kind.alias("kind"),
        )

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def get_value_spans(verdict: str) -> Column:
        findings = filter_findings("verdict", verdict)
        return array_distinct(
            transform(
                findings,
                lambda x: build_span(x["verdict"], x["value_start"], x["value_end"]),
            )
        )

    base_spans = transform(
        filter_findings("kind", *BASE_SECRET_KINDS),
        lambda x: build_span(x["kind"], x["start"], x["end"]),
    )
    return secret_scan.scan_secrets(
        read_table(spark, data_dir), owner="source", repository="doc_id"
    ).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(concat(base_spans, get_value_spans(secret_scan.LIVE))).alias(
            "spans"
        ),
        size(get_value_spans(secret_scan.LIVE)).cast("long").alias("n_live"),
        size(get_value_spans(secret_scan.EXAMPLE)).cast("long").alias("n_example"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices: exact match positions of three base phrases, and all fuzzy matches.

    `score` is the similarity of the closest match, and `spans` lists every match as label:start:end:edits.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["wording"].isin(*BASE_NOTICES),
    )
    spans = transform(
        "matches",
        lambda x: concat_ws(":", x["label"], x["start"], x["end"], x["edits"]),
    )
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
        array_join(spans, ",").alias("spans"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of conversations from `read_chat_trees`, to validate against their source."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
    )
