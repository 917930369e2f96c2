"""Pack documents into training sequences along a space-filling curve, so adjacent documents have similar vocabulary.

Documents are range-partitioned and sorted by Hilbert key. Each range is one task, which tokenizes its documents in
order, appends a separator to each, and splits the token stream into sequences; only a range's last sequence can be
short. Texts are shuffled once and tokenized once, and token ids are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from stridelake.llm.arrays import (
    Batches,
    as_binary,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from stridelake.llm.hilbert import compute_text_keys
from stridelake.llm.vocabularies import broadcast_vocabulary
from stridelake.llm.words import cast_id_to_long, sanitize_text

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_SORT_KEY_DTYPE = np.dtype([("key", np.int64), ("lot", np.int64)])
_MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 32
_MAX_CACHED_WORDS = 1_000_000
_TEXTS_PER_CALL = 64
_JOINED_WORDS = 64
_TOKENIZE_SLICE_BYTES = 2 << 20

# Latin letters, optionally followed by one punctuation mark.
_SIMPLE_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]?$"


class BatchEncoder:
    """Tokenize batches of texts, caching token ids per word if the tokenizer splits on whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        # A task has one core, and each extra tokenizer thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = " One  two,\tthree\n\n4\x0bfive\x0c'six\r\nseven. "
        self.by_word = np.array_equal(
            self._encode([probe])[0], self._encode(probe.split())[0]
        )
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocab = self.tokenizer.get_vocab() if suffix else {}
        self.word_ends = np.array(
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)],
            np.int64,
        )
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.counts = (
            pa.array([], pa.string()),
            np.empty(0, "<u4"),
            np.empty(0, np.int32),
        )

    def _encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        texts = iter(texts)
        ids = [np.empty(0, "<u4")]
        counts = []
        while chunk := list(islice(texts, _TEXTS_PER_CALL)):
            encoded = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    chunk, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            counts.extend(map(len, encoded))
        return np.concatenate(ids), np.array(counts, np.int32)

    def _encode_simple(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode`, but twice as fast: encode the joined words, then split on end-of-word tokens."""
        ids, _ = self._encode(
            " ".join(words[i : i + _JOINED_WORDS])
            for i in range(0, len(words), _JOINED_WORDS)
        )
        ends = np.flatnonzero(np.isin(ids, self.word_ends)) + 1
        pretoken_counts = 2 - np.fromiter(map(str.isalpha, words), np.int64)
        if len(ends) != pretoken_counts.sum():
            return self._encode(words)
        return ids, np.diff(ends[np.cumsum(pretoken_counts) - 1], prepend=0).astype(
            np.int32
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any that are missing."""
        if len(self.words) > _MAX_CACHED_WORDS:
            self._forget()
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_simple = pc.match_substring_regex(words.take(misses), _SIMPLE_WORD).to_numpy(
            zero_copy_only=False
        )
        for indices, encode in (
            (misses[is_simple], self._encode_simple),
            (misses[~is_simple], self._encode),
        ):
            ids, counts = encode(words.take(indices).to_pylist())
            cache_indices[indices] = len(self.words) + np.arange(len(indices))
            self.words = pa.concat_arrays([self.words, words.take(indices)])
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate(
                [self.counts, counts]
            )
        return cache_indices

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offset into them."""
        if not self.by_word:
            ids, counts = self._encode(texts.to_pylist())
            return ids, lengths_to_offsets(counts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        cache_indices = self._look_up(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        counts = self.counts[cache_indices]
        return (
            self.ids[
                concat_ranges(lengths_to_offsets(self.counts)[cache_indices], counts)
            ],
            lengths_to_offsets(counts)[word_lists.offsets.to_numpy()],
        )


def _assign_hilbert_ranges(df: DataFrame, seed: int, bounds: np.ndarray) -> DataFrame:
    """Add each row's Hilbert `key` and its `range` in the sorted `bounds`. `lot` is a salt that splits skewed keys."""

    def assign_ranges(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sort_keys = np.empty(len(batch), _SORT_KEY_DTYPE)
            sort_keys["key"], sort_keys["lot"] = (
                compute_text_keys(batch["text"], seed),
                batch["lot"].to_numpy(),
            )
            keyed = batch.append_column("key", pa.array(sort_keys["key"]))
            yield keyed.append_column(
                "range", pa.array(np.searchsorted(bounds, sort_keys), pa.int32())
            )

    return df.mapInArrow(
        assign_ranges, "doc_id long, text string, lot long, key long, range int"
    )


def _range_partition_and_sort(
    docs: DataFrame, range_documents: int, seed: int
) -> DataFrame:
    """Range-partition and sort by Hilbert key. Unlike `repartitionByRange`, the bounds come from a hash-based sample,
    so they are deterministic and finding them only requires keys for the sampled rows.
    """
    salt = xxhash64(lit(seed), "doc_id", sanitize_text()).alias("lot")
    salted_df = docs.select(cast_id_to_long(), sanitize_text(), salt)
    num_docs = docs.count()
    num_ranges = min(num_docs // range_documents + 1, _MAX_RANGES)
    bounds = np.empty(0, _SORT_KEY_DTYPE)
    if num_ranges > 1:
        sample_df = salted_df.filter(
            pmod("lot", lit(num_docs)) < num_ranges * _SAMPLES_PER_RANGE
        )
        sample_keys = (
            _assign_hilbert_ranges(sample_df, seed, bounds)
            .select("key", "lot")
            .distinct()
            .toArrow()
        )
        sort_keys = np.sort(
            np.rec.fromarrays(
                [column.to_numpy() for column in sample_keys.columns],
                dtype=_SORT_KEY_DTYPE,
            )
        )
        bounds = np.array(
            [
                chunk[0]
                for chunk in np.array_split(sort_keys, num_ranges)[1:]
                if len(chunk)
            ],
            _SORT_KEY_DTYPE,
        )
    partitioned_df = _assign_hilbert_ranges(salted_df, seed, bounds).repartitionById(
        len(bounds) + 1, "range"
    )
    return partitioned_df.sortWithinPartitions("key", "lot").select(
        "range", "doc_id", "text"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    sequence_length: int = 2048,
    range_documents: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece (the part of a document within one sequence).

    Every token, including each document's trailing `separator_id`, belongs to exactly one piece. A piece has its
    `doc_id`, its `start` in the document, its `length`, the document's `doc_tokens`, a `sequence_id` that increases
    along the curve, its `offset` in that sequence, and its `ids` as little-endian 32-bit integers. The pieces of a
    sequence are consecutive rows of one partition.

    Null or empty text produces only a separator. Rows with null ids and duplicate rows are packed like any other,
    extra columns are ignored, and empty input produces empty output. Each task processes about `range_documents`
    documents, or more once the limit of 100,000 tasks is reached; task memory does not depend on that number.
    """
    tokenizer_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Batches:
        encoder = BatchEncoder(tokenizer_broadcast.value)
        tokens_packed = 0
        for batch in slice_batches(batches, max_bytes=_TOKENIZE_SLICE_BYTES):
            ids, offsets = encoder(batch["text"])
            ids = np.insert(ids, offsets[1:], separator_id)
            offsets = offsets + np.arange(len(offsets))
            boundaries = np.union1d(
                offsets,
                np.arange(-tokens_packed % sequence_length, len(ids), sequence_length),
            )
            row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
            sequence_indices, sequence_offsets = np.divmod(
                tokens_packed + boundaries[:-1], sequence_length
            )
            tokens_packed += len(ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": boundaries[:-1] - offsets[row_indices],
                    "length": np.diff(boundaries),
                    "doc_tokens": np.diff(offsets)[row_indices],
                    "sequence_id": (batch["range"][0].as_py() << 32) + sequence_indices,
                    "offset": sequence_offsets,
                    "ids": as_binary(ids, boundaries),
                }
            )

    return _range_partition_and_sort(docs, range_documents, seed).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, its `ids`, its unpadded `length`, and its pieces' `doc_ids` and
    `offsets`. A sequence is padded to `sequence_length` unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        when(bit_count("length") == 1, ids).otherwise(padded_ids).alias("ids"),
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
