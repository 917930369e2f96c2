"""Detect short license notices with fuzzy matching that tolerates typos, line wrapping and punctuation changes.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. Aho-Corasick finds
all seeds in one pass, and a regex with bounded edit distance verifies each candidate position. Texts and notices
are normalized to words: runs of lower-cased ASCII letters, digits and non-ASCII characters. No shuffle is required.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stridelake.llm.arrays import Batches, slice_batches
from stridelake.llm.words import ALPHANUMERIC, cast_id_to_long, sanitize_text


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies the license `label`, with the maximum Levenshtein distance allowed for a match."""

    label: str
    wording: str
    max_edits: int = 0


# Standard short notices for common licenses. Phrases that a single edit could turn into other words must match exactly.
NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache-2.0", "apache license version 2 0", 2),
    LicenseNotice("apache-2.0", "licensed under the apache license", 3),
    LicenseNotice("apache-2.0", "spdx license identifier apache 2 0"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0 1 0 universal", 1),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice(
        "isc", "permission to use copy modify and or distribute this software", 3
    ),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 3),
    LicenseNotice("mit", "spdx license identifier mit"),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("reserved", "all rights reserved", 2),
)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()
_MATCH_INT_FIELDS = dict.fromkeys(["word", "start", "end", "edits"], pa.int64())
_MATCH_TYPE = pa.struct(
    _MATCH_INT_FIELDS
    | {"label": pa.string(), "wording": pa.string(), "similarity": pa.float64()}
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


def _normalize_text(text: str) -> str:
    """Join normalized words with single spaces and pad both ends, so exact matches fall on word boundaries."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()


class NoticeFinder:
    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self.notices = notices
        self.wordings = [_normalize_text(notice.wording) for notice in notices]
        self.patterns = []
        self.seeds = ahocorasick.Automaton()
        for notice_idx, (notice, wording) in enumerate(zip(notices, self.wordings)):
            if len(wording.strip()) <= 2 * notice.max_edits:
                raise ValueError(
                    f"{notice.wording!r} is too short for {notice.max_edits} edits"
                )
            edit_limits = range(1, notice.max_edits + 1)
            self.patterns.append(
                [
                    regex.compile(f"(?:{regex.escape(wording)}){{e<={edits}}}")
                    for edits in edit_limits
                ]
            )
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(wording) * i // n_seeds for i in range(n_seeds + 1)
            ):
                self.seeds.add_word(
                    wording[start:end],
                    [*self.seeds.get(wording[start:end], []), (notice_idx, end - 1)],
                )
        self.seeds.make_automaton()

    def _verify(
        self, normalized: str, notice_idx: int, start: int
    ) -> tuple[int, int, int] | None:
        """Return (edits, start, end) for the notice's match with the fewest edits near `start`, or None."""
        wording = self.wordings[notice_idx]
        max_edits = self.notices[notice_idx].max_edits
        if start >= 0 and normalized.startswith(wording, start):
            return 0, start, start + len(wording)
        best = None
        window_start = max(start - max_edits, 0)
        window = normalized[window_start : start + len(wording) + max_edits]
        for pattern in reversed(self.patterns[notice_idx]):
            if not (match := pattern.search(window)):
                break
            best = (
                sum(match.fuzzy_counts),
                window_start + match.start(),
                window_start + match.end(),
            )
        return best

    def find(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and the matches sorted by position.

        When matches of the same notice overlap, keep the one with the fewest edits. Exact matches are always kept.
        """
        normalized = _normalize_text(text)
        candidates = {
            (idx, end - offset)
            for end, entries in self.seeds.iter(normalized)
            for idx, offset in entries
        }
        verified = sorted(
            (*match, idx)
            for idx, start in candidates
            if (match := self._verify(normalized, idx, start))
        )
        if not verified:
            return normalized.count(" ") - 1, []
        spans = [word.span() for word in _WORD.finditer(text)]
        word_starts = list(
            accumulate((end - start + 1 for start, end in spans), initial=1)
        )
        matches, matched_words = [], set()
        for edits, start, end, notice_idx in verified:
            first_word = (
                bisect_right(word_starts, start + (normalized[start] == " ")) - 1
            )
            last_word = bisect_right(word_starts, end - 1) - 1
            covered = {(notice_idx, word) for word in range(first_word, last_word + 1)}
            if edits == 0 or matched_words.isdisjoint(covered):
                matched_words |= covered
                notice = self.notices[notice_idx]
                similarity = 1 - edits / len(self.wordings[notice_idx].strip())
                position = first_word, spans[first_word][0], spans[last_word][1]
                matches.append(
                    (*position, edits, notice.label, notice.wording, similarity)
                )
        return len(spans), sorted(matches)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return `doc_id`, `n_words` and the license `matches`, sorted by position, for every input row.

    Each match contains the index of its first `word`, its `start` and `end` offsets in the text (code points, end
    exclusive), the number of `edits`, the notice's `label` and `wording`, and a `similarity` of 1 - edits / length.
    Zero edits means the normalized words match exactly. Null ids and duplicate rows are preserved, other columns
    are ignored, and empty input produces empty output.
    """
    if not notices:
        raise ValueError("there are no notices to look for")
    finder = NoticeFinder(notices)

    def scan_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            word_counts, matches = zip(*map(finder.find, batch["text"].to_pylist()))
            yield pa.record_batch(
                [batch["doc_id"], list(word_counts), list(matches)],
                schema=_SCAN_RESULT_SCHEMA,
            )

    return docs.select(cast_id_to_long(), sanitize_text()).mapInArrow(
        scan_batches, from_arrow_schema(_SCAN_RESULT_SCHEMA)
    )
