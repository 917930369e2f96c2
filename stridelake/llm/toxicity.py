"""Toxicity scoring with a classifier chain: one linear model per category, using earlier probabilities as features.

Each model is trained on out-of-fold predictions of the earlier ones, so its weights reflect how they perform on
unseen texts. The other inputs are text length and binary occurrence features: words, their prefixes of four to
seven bytes, and the symbols that follow words. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log,
    try_divide,
    xxhash64,
)

from stridelake.llm.arrays import (
    Batches,
    lengths_to_offsets,
    owners,
    run_starts,
    splitmix64,
    slice_batches,
)
from stridelake.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from stridelake.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    cast_id_to_long,
    sanitize_text,
    hash_shingles,
)
from stridelake.operators.rows import keep_first_per_key
from stridelake.sources.scratch import Store, working_tables

_STEM_PREFIX_LENGTHS = (4, 5, 6, 7)
_FILTER_BITS = 20
_L2_PENALTY = 1.0
_CHAIN_SCALE = 6.0
_COUNT_SLICE_BYTES = 4 << 20

# A feature is selected for a category if it exceeds this odds ratio and its G-test statistic is significant at
# about p = 1e-5.
_MIN_ODDS_RATIO = 3.0
_MIN_EVIDENCE = 18.0


def _extract_feature_hashes(
    tokens: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, feature hashes) for each feature type: words, prefixes and trailing symbols."""
    text_indices = owners(tokens.offsets)
    yield text_indices, tokens.hashes()
    for prefix_length in _STEM_PREFIX_LENGTHS:
        word_indices, stem_hashes = tokens.stems(prefix_length)
        yield text_indices[word_indices], stem_hashes
    word_ends = tokens.starts + tokens.lengths
    next_bytes = tokens.content[word_ends]
    symbol_indices = np.flatnonzero(next_bytes > ord(" "))
    yield text_indices[symbol_indices], splitmix64(
        next_bytes[symbol_indices].astype(np.uint64)
    )


def _distinct_coordinates(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(rows << 32 | columns)
    packed = packed[run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def _vectorize_texts(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Return a binary document-term matrix over the sorted `vocabulary`, and each text's word count."""
    tokens = TokenizedTexts(texts, ALPHANUMERIC)
    shift = np.uint64(64 - _FILTER_BITS)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[vocabulary >> shift] = True
    coordinates = []
    for rows, hashes in _extract_feature_hashes(tokens):
        candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
        columns = np.minimum(
            np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
        )
        coordinates.append(
            np.stack([rows[candidates], columns])[
                :, vocabulary[columns] == hashes[candidates]
            ]
        )
    rows, columns = _distinct_coordinates(*np.concatenate(coordinates, axis=1))
    return SparseMatrix(
        rows, columns, np.ones(len(rows)), (len(texts), len(vocabulary))
    ), np.diff(tokens.offsets)


def _build_dense_features(
    word_counts: np.ndarray, previous_probs: list[np.ndarray]
) -> np.ndarray:
    """Stack the intercept, log word count and earlier probabilities, the last scaled to act as strong features."""
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            np.log1p(word_counts),
            *(_CHAIN_SCALE * p for p in previous_probs),
        ]
    )


def _fit_binary_classifier(
    sparse: SparseMatrix, dense: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit weights for the sparse and dense features, using only the rows in `train_mask`.

    During fitting, each sparse feature is scaled by its log-count ratio (Wang and Manning, 2012). This allows a
    large weight for a rare but predictive word, but not for a common one.
    """
    is_positive = train_mask & (labels == 1)
    pos_counts = sparse.column_sums(is_positive)
    doc_freq = sparse.column_sums(train_mask)
    base_rate = (is_positive.sum() + 0.5) / (train_mask.sum() + 1)
    cells = (
        (pos_counts, doc_freq * base_rate),
        (doc_freq - pos_counts, doc_freq * (1 - base_rate)),
    )
    g_statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        for observed, expected in cells
    )
    log_ratio = np.log(
        (pos_counts + base_rate)
        / (doc_freq - pos_counts + 1 - base_rate)
        * (1 - base_rate)
        / base_rate
    )
    scale = np.where(
        (g_statistic >= _MIN_EVIDENCE) & (log_ratio > np.log(_MIN_ODDS_RATIO)),
        log_ratio,
        0,
    )

    entry_mask = train_mask[sparse.rows] & (scale[sparse.columns] > 0)
    rows = (np.cumsum(train_mask) - 1)[sparse.rows[entry_mask]]
    columns = sparse.columns[entry_mask]
    features = SparseMatrix(
        rows, columns, scale[columns], (train_mask.sum(), sparse.shape[1])
    ).beside(SparseMatrix.of(dense[train_mask]))
    prior = np.zeros(features.shape[1])
    prior[sparse.shape[1]] = np.log(base_rate / (1 - base_rate))
    return fit_logistic(
        features, labels[train_mask], _L2_PENALTY, prior
    ) * np.concatenate([scale, np.ones(dense.shape[1])])


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. `held_out` has each category's out-of-fold precision and recall at a threshold of 0.5."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: tuple[np.ndarray, ...]
    held_out: dict[str, tuple[float, float]]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array of probabilities per category, in chain order."""
        sparse, word_counts = _vectorize_texts(texts, self.vocabulary)
        probs: list[np.ndarray] = []
        for weights in self.weights:
            probs.append(
                sigmoid(
                    sparse.beside(
                        SparseMatrix.of(_build_dense_features(word_counts, probs))
                    ).times(weights)
                )
            )
        return probs

    def probabilities(self) -> Column:
        """Return a struct column of per-category probabilities for the whole `text`; null is scored as empty."""

        @arrow_udf(
            f"struct<{', '.join(f'`{name}`: double' for name in self.categories)}>"
        )
        def predict(texts: pa.Array) -> pa.Array:
            batch_probs = [
                self.predict(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
            columns = np.concatenate(
                [np.empty((len(self.categories), 0)), *batch_probs], axis=1
            )
            return pa.StructArray.from_arrays(list(columns), self.categories)

        return predict(sanitize_text())


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` texts, deduplicated by MinHash (`family`) and label vector (`marks`).

    This keeps a heavily duplicated text from dominating the training data or leaking across folds.
    """

    def add_minhash(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingle_hashes, offsets = hash_shingles(batch["text"], 5)
            yield batch.append_column(
                "family",
                pa.array(
                    np.minimum.reduceat(shingle_hashes, offsets[:-1]).view(np.int64)
                ),
            )

    majority_labels = array(
        *(
            F.round(avg((col(name).cast("double") >= 0.5).cast("double")))
            for name in categories
        )
    )
    doc_labels = (
        labels.groupBy(cast_id_to_long())
        .agg(majority_labels.alias("marks"))
        .filter(array_max("marks").isNotNull())
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    labelled_docs = docs.select(cast_id_to_long(), sanitize_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    schema = "doc_id long, text string, marks array<double>, family long"
    hashed_docs = keep_first_per_key(
        labelled_docs, ["doc_id"], [xxhash64("text")]
    ).mapInArrow(add_minhash, schema)
    return keep_first_per_key(hashed_docs, ["family", "marks"], ["doc_id"])


def _marks(labels: pa.Array, num_categories: int) -> np.ndarray:
    return labels.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_categories)


def _select_vocabulary(
    sample: DataFrame, num_categories: int, max_features: int, store: Store
) -> np.ndarray:
    """Count the sample's features in Spark, and keep those that might pass feature selection in some fold."""

    def count_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=_COUNT_SLICE_BYTES):
            rows, hashes = map(
                np.concatenate,
                zip(
                    *_extract_feature_hashes(
                        TokenizedTexts(batch["text"], ALPHANUMERIC)
                    )
                ),
            )
            encoded = pc.dictionary_encode(hashes.view(np.int64))
            rows, columns = _distinct_coordinates(rows, encoded.indices.to_numpy())
            counts = {"cue": encoded.dictionary}
            for index, labels in enumerate(_marks(batch["marks"], num_categories).T):
                counts[f"hits{index}"] = np.bincount(
                    columns, (labels == 1)[rows], len(encoded.dictionary)
                )
                counts[f"misses{index}"] = np.bincount(
                    columns, (labels == 0)[rows], len(encoded.dictionary)
                )
            if len(hashes):
                yield pa.record_batch(counts)

    count_columns = [
        f"{kind}{index}"
        for index in range(num_categories)
        for kind in ("hits", "misses")
    ]
    partial_counts = sample.mapInArrow(
        count_features,
        ", ".join(["cue long", *(f"{name} double" for name in count_columns)]),
    )
    totals = partial_counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    counts = store(totals.filter(greatest(lit(0), *count_columns[::2]) > 1))
    base_rates = sample.agg(
        *(avg(col("marks")[index]) for index in range(num_categories))
    ).first()
    selected_hashes = []
    for index, base_rate in enumerate(base_rates):
        if base_rate and base_rate < 1:
            pos_count = col(f"hits{index}")
            neg_count = col(f"misses{index}")
            cells = (
                (pos_count, (pos_count + neg_count) * base_rate),
                (neg_count, (pos_count + neg_count) * (1 - base_rate)),
            )
            g_statistic = 2 * sum(
                observed * log(try_divide(greatest(observed, lit(1)), expected))
                for observed, expected in cells
            )
            has_high_odds_ratio = (
                pos_count * (1 - base_rate) > neg_count * base_rate * _MIN_ODDS_RATIO
            )
            candidates = counts.filter(
                has_high_odds_ratio & (g_statistic >= _MIN_EVIDENCE / 2)
            )
            selected_hashes += [
                row.cue
                for row in candidates.orderBy(g_statistic.desc(), "cue")
                .select("cue")
                .take(max_features)
            ]
    return np.unique(np.array(selected_hashes, np.int64).view(np.uint64))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 40_000,
    max_features: int = 8192,
    folds: int = 5,
) -> ClassifierChain:
    """Fit a chain for the 0/1 columns `categories` of `labels`, in that order, on at most `max_rows` labelled ids.

    A null label excludes a document from that category only. Multiple labels for one id are resolved by majority
    vote, with ties counting as 1. Each category contributes up to `max_features` features; only their occurrences
    in the sample are collected to the driver, never the texts. A category without labels scores 0.5 for every
    text, which flags nothing.
    """
    with working_tables() as store:
        sample = store(_sample_training_data(docs, labels, categories, max_rows))
        vocabulary = _select_vocabulary(sample, len(categories), max_features, store)

        def vectorize_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                sparse, word_counts = _vectorize_texts(batch["text"], vocabulary)
                offsets = lengths_to_offsets(
                    np.bincount(sparse.rows, minlength=len(batch))
                )
                feature_indices = pa.ListArray.from_arrays(
                    offsets, sparse.columns.astype(np.int32)
                )
                with_word_counts = batch.drop_columns("text").append_column(
                    "words", pa.array(word_counts)
                )
                yield with_word_counts.append_column("cues", feature_indices)

        schema = (
            "doc_id long, marks array<double>, family long, words long, cues array<int>"
        )
        vectorized = (
            sample.mapInArrow(vectorize_batches, schema).toArrow().sort_by("doc_id")
        )

    feature_indices = vectorized["cues"].combine_chunks()
    rows = pc.list_parent_indices(feature_indices).to_numpy()
    columns = feature_indices.flatten().to_numpy().astype(np.int64)
    sparse = SparseMatrix(
        rows, columns, np.ones(len(rows)), (len(feature_indices), len(vocabulary))
    )
    fold_ids = vectorized["family"].to_numpy() % folds
    weights, previous_probs, oof_metrics = [], [], {}
    for name, targets in zip(
        categories, _marks(vectorized["marks"].combine_chunks(), len(categories)).T
    ):
        dense = _build_dense_features(vectorized["words"].to_numpy(), previous_probs)
        has_label = ~np.isnan(targets)
        features = sparse.beside(SparseMatrix.of(dense))
        oof_probs = np.zeros(len(targets))
        for fold in range(folds):
            fold_weights = _fit_binary_classifier(
                sparse, dense, targets, has_label & (fold_ids != fold)
            )
            oof_probs[fold_ids == fold] = sigmoid(features.times(fold_weights))[
                fold_ids == fold
            ]
        weights.append(_fit_binary_classifier(sparse, dense, targets, has_label))
        previous_probs.append(oof_probs)
        is_flagged, is_positive = has_label & (oof_probs > 0.5), targets == 1
        oof_metrics[name] = tuple(
            float((is_flagged & is_positive).sum() / max(mask.sum(), 1))
            for mask in (is_flagged, is_positive)
        )
    return ClassifierChain(tuple(categories), vocabulary, tuple(weights), oof_metrics)


def _exceeds_threshold(
    probabilities: Column, categories: Sequence[str], threshold: float
) -> Column:
    return array_max(array(*(probabilities[name] for name in categories))) > threshold


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every row, returning `doc_id`, `rejected` and one `<category>_probability` column per category.

    A row is rejected if the probability of any category in `reject` (default: all) exceeds `threshold`. Duplicate
    rows and null ids are scored normally, other columns are ignored, and empty input gives empty output.
    """
    scores = col("scores")
    return docs.select("doc_id", chain.probabilities().alias("scores")).select(
        "doc_id",
        _exceeds_threshold(scores, reject or chain.categories, threshold).alias(
            "rejected"
        ),
        *(scores[name].alias(f"{name}_probability") for name in chain.categories),
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows that `score_toxicity` rejects, preserving all input columns regardless of name."""
    return docs.filter(
        ~_exceeds_threshold(
            chain.probabilities(), reject or chain.categories, threshold
        )
    )
