import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm.arrays import slice_batches
from stridelake.llm.components import find_connected_components
from stridelake.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    sanitize_text,
    hash_shingles,
)
from stridelake.sources.scratch import working_tables

TEXTS = st.lists(st.text("abAé .\n\x00", max_size=60), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall("[abé]+", text.lower()) for text in texts]
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:], ALPHANUMERIC)
    assert np.diff(tokenized.offsets).tolist() == [len(words) for words in expected]
    all_words = sum(expected, [])
    assert (
        len(set(all_words))
        == len(set(tokenized.hashes()))
        == len(set(zip(all_words, tokenized.hashes())))
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(
        set(TokenizedTexts(pa.array([" ".join(words)]), ALPHANUMERIC).hashes())
    ) == len(words)


def test_short_text_produces_single_shingle():
    hashes, offsets = hash_shingles(
        pa.array(["a b", "A  b", "b a", "", "a b c d e f"]), 5
    )
    assert (
        offsets.tolist() == [0, 1, 2, 3, 4, 6]
        and hashes[0] == hashes[1]
        and len(set(hashes)) == 5
    )


def test_slice_batches_preserves_rows_and_order():
    batch = pa.record_batch({"text": ["x" * 5000, None, "", "y" * 900, "z"]})
    slices = list(slice_batches([batch, batch.slice(0, 0)], max_bytes=1000))
    assert (
        len(slices) > 1
        and pa.Table.from_batches(slices).to_pylist() == batch.to_pylist()
    )


def test_sanitize_text_replaces_invalid_utf8(spark):
    assert (
        spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
        .select(sanitize_text())
        .first()
        .text
        == "a\ufffdb"
    )


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path_nodes = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, node) for node in range(1000, 1500)),
    ]
    with working_tables() as store:
        components = find_connected_components(
            store(spark.createDataFrame(edges, "node long, parent long")), store
        ).collect()
    assert sorted(components) == [
        (node, 0 if node < 300 else 1000)
        for node in [*range(300), *range(1000, 1500), 2000]
    ]
