"""Detect credentials and distinguish live secrets from widely copied examples.

Regex patterns find candidates in one pass. Matched values are hashed immediately and never stored or shuffled. The
distinct repositories and owners of each hash are then counted across the corpus: a value shared by many owners is
an example, while a high-entropy value with few owners is probably live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stridelake.llm.arrays import Batches, slice_batches
from stridelake.llm.words import cast_id_to_long, sanitize_text
from stridelake.operators.joins import lookup_join
from stridelake.sources.scratch import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of candidate secret.

    The value is the last capture group, or the whole match if there is none, and needs at least `min_length`
    characters. The pattern must be valid in both Python and RE2, which is used to prefilter the texts.
    """

    kind: str
    pattern: str
    min_length: int = 1


ASSIGNMENT = Detector(
    "assign",
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    6,
)
ACCESS_KEY = Detector("access", r"AKIA[A-Z0-9]{16,}")
HEX_STRING = Detector("hex", r"[0-9a-f]{24,}")
DETECTORS = (
    ASSIGNMENT,
    ACCESS_KEY,
    HEX_STRING,
    Detector(
        "prefixed",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|npm_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    Detector("bearer", r"\b(?i:bearer)\x20+([A-Za-z0-9+/_.=-]{20,})"),
    Detector("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 6),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([A-Za-z0-9+/=]+(?:\s+[A-Za-z0-9+/=]+)*)",
        32,
    ),
)

# Substrings that mark a value as a placeholder rather than a real credential.
_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|change_?me|placeholder|your|redacted|xxxx|123456|[$<{*]"
)
_MIN_ENTROPY_BITS = 24
_SPAN_FIELDS = dict.fromkeys(["start", "end", "value_start", "value_end"], pa.int64())
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.string()}
        | _SPAN_FIELDS
        | {"fingerprint": pa.binary(), "random": pa.bool_()}
    )
)
_SCAN_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "owner", "repository"], pa.int64())
    | {"candidates": _CANDIDATES_TYPE}
)


def looks_random(value: str) -> bool:
    """Return whether a value has enough entropy to be a credential and contains no placeholder markers."""
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    return entropy_bits >= max(
        _MIN_ENTROPY_BITS, 2 * len(value)
    ) and not _PLACEHOLDER.search(value)


def _find_candidates(
    docs: DataFrame, owner: str, repository: str, detectors: Sequence[Detector]
) -> DataFrame:
    patterns = [re.compile(detector.pattern, re.ASCII) for detector in detectors]
    prefilter_pattern = "|".join(f"(?:{detector.pattern})" for detector in detectors)

    def scan_text(text: str) -> list[tuple]:
        candidates = []
        for detector, pattern in zip(detectors, patterns):
            for match in pattern.finditer(text):
                if len(value := match[pattern.groups]) >= detector.min_length:
                    fingerprint = hashlib.sha256(value.encode()).digest()[:16]
                    spans = (*match.span(), *match.span(pattern.groups))
                    candidates.append(
                        (detector.kind, *spans, fingerprint, looks_random(value))
                    )
        return candidates

    def scan_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=8 << 20):
            match_mask = pc.match_substring_regex(
                batch["text"], prefilter_pattern
            ).to_pylist()
            candidates = [
                scan_text(batch["text"][i].as_py()) if has_match else []
                for i, has_match in enumerate(match_mask)
            ]
            yield batch.drop_columns("text").append_column(
                "candidates", pa.array(candidates, _CANDIDATES_TYPE)
            )

    hashed_keys = xxhash64(owner).alias("owner"), xxhash64(repository).alias(
        "repository"
    )
    return docs.select(cast_id_to_long(), *hashed_keys, sanitize_text()).mapInArrow(
        scan_partition, from_arrow_schema(_SCAN_RESULT_SCHEMA)
    )


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return each row's `doc_id` and its `findings` sorted by position. `owner` and `repository` are column names.

    A finding has its `start`, `end` and `kind`, its value's `value_start`, `value_end` and `fingerprint`, the number
    of `owners` and `repositories` with that value, and a `verdict`. The verdict is "example" if the counts reach both
    `min_example_owners` and `min_example_repositories`, else "live" if the value looks random, else "placeholder".
    Positions are in code points with exclusive ends; matches of one kind are leftmost and non-overlapping.

    Repositories are counted per owner, and null counts as a distinct owner or repository. Duplicate rows each get a
    result but do not increase the counts. Null ids are preserved, extra columns are ignored, and empty input
    produces empty output.
    """
    with_row_ids = _find_candidates(docs, owner, repository, detectors).withColumn(
        "row", monotonically_increasing_id()
    )
    scanned = materialize(with_row_ids)
    candidates = scanned.select(
        "row", "doc_id", "owner", "repository", inline("candidates")
    )

    # Each step groups by fewer columns and uses map-side aggregation, so a very common value does not cause skew.
    occurrences = candidates.select("fingerprint", "owner", "repository").distinct()
    repos_per_owner = occurrences.groupBy("fingerprint", "owner").count()
    fingerprint_counts = repos_per_owner.groupBy("fingerprint").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )

    is_example = (col("owners") >= min_example_owners) & (
        col("repositories") >= min_example_repositories
    )
    verdict = (
        when(is_example, EXAMPLE)
        .when(col("random"), LIVE)
        .otherwise(PLACEHOLDER)
        .alias("verdict")
    )
    fields = [
        "start",
        "end",
        "kind",
        "value_start",
        "value_end",
        "fingerprint",
        "owners",
        "repositories",
    ]
    grouped_by_row = lookup_join(
        candidates, materialize(fingerprint_counts), ["fingerprint"]
    ).groupBy("row", "doc_id")
    findings_df = grouped_by_row.agg(
        sort_array(collect_list(struct(*fields, verdict))).alias("findings")
    ).drop("row")
    empty_findings = (
        array().cast(findings_df.schema["findings"].dataType).alias("findings")
    )
    return findings_df.unionByName(
        scanned.where(size("candidates") == 0).select("doc_id", empty_findings)
    )
