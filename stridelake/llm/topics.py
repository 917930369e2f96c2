"""Coarse clustering of texts by their most common words, which mainly separates languages.

Topics only determine which texts are stored and scored together, so a wrong topic affects speed but never results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import substring, xxhash64

from stridelake.llm.arrays import owners, slice_batches
from stridelake.llm.words import ALPHANUMERIC, TokenizedTexts

_SAMPLE_SIZE = 2000
_PREFIX_CHARS = 400
_VOCABULARY_SIZE = 256
_MAX_TOPICS = 48
_ITERATIONS = 8

# Centroids with a cosine similarity above this threshold are treated as one topic.
_SIMILARITY_THRESHOLD = 0.6


def _build_term_vectors(words: TokenizedTexts, terms: np.ndarray) -> np.ndarray:
    """Return a binary bag-of-words vector over `terms` for each text."""
    columns = (
        pc.index_in(words.hashes(), pa.array(terms)).fill_null(len(terms)).to_numpy()
    )
    vectors = np.zeros((len(words.offsets) - 1, len(terms) + 1), np.float32)
    vectors[owners(words.offsets), columns] = 1
    return vectors[:, :-1]


@dataclass(frozen=True)
class Topics:
    """A topic model: the hashes of the most common `terms` and one unit-length centroid over them per topic."""

    terms: np.ndarray
    centres: np.ndarray

    def of(self, texts: pa.Array) -> np.ndarray:
        """Predict each text's topic id from its prefix."""
        if len(self.centres) < 2 or not len(texts):
            return np.zeros(len(texts), np.int64)
        prefixes = pa.record_batch(
            {"text": pc.utf8_slice_codeunits(texts, 0, _PREFIX_CHARS)}
        )
        vector_batches = (
            _build_term_vectors(TokenizedTexts(batch["text"], ALPHANUMERIC), self.terms)
            for batch in slice_batches([prefixes])
        )
        return np.concatenate(
            [(vectors @ self.centres.T).argmax(axis=1) for vectors in vector_batches]
        )


def cluster_texts(texts: pa.Array) -> Topics:
    """Run spherical k-means, initializing from the first texts and dropping near-duplicate centroids."""
    if not len(texts):
        return Topics(np.empty(0, np.uint64), np.empty((0, 0)))
    words = TokenizedTexts(texts, ALPHANUMERIC)
    terms, counts = np.unique(words.hashes(), return_counts=True)
    terms = terms[np.argsort(-counts, kind="stable")[:_VOCABULARY_SIZE]]
    vectors = _build_term_vectors(words, terms)
    vectors = vectors[vectors.any(axis=1)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = vectors[:_MAX_TOPICS]
    for _ in range(_ITERATIONS if len(centroids) else 0):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack(
            [
                vectors[assignments == topic].sum(axis=0)
                for topic in np.unique(assignments)
            ]
        )
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        centroids = centroids[
            np.tril(centroids @ centroids.T, -1).max(axis=1) <= _SIMILARITY_THRESHOLD
        ]
    return Topics(terms, centroids)


def fit_topics(docs: DataFrame) -> Topics:
    """Fit topics on `docs` (doc_id, text), using the first 400 characters of 2,000 documents sampled by id hash."""
    prefixes = docs.select(
        xxhash64("doc_id").alias("lot"),
        substring("text", 1, _PREFIX_CHARS).alias("text"),
    )
    return cluster_texts(
        prefixes.orderBy("lot").limit(_SAMPLE_SIZE).toArrow()["text"].combine_chunks()
    )
