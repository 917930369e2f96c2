import zlib
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridelake.llm.hilbert import compute_text_keys, hilbert_keys
from stridelake.llm.packing import BatchEncoder, assemble_sequences, pack_documents
from stridelake.llm.queries import build_standard_packing
from stridelake.llm.vocabularies import vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, apply_random_edits, make_df, generate_text

ROWS = [
    (i, generate_text(i if i % 3 else "hot", 90)) for i in range(400)
] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("word_bpe_49k.json")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return BatchEncoder(Tokenizer.from_file(vocabulary_path(request.param)).to_str())


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_hilbert_order_clusters_similar_texts():
    texts = [apply_random_edits(generate_text(i % 20, 300), i, 3) for i in range(400)]
    topics = np.argsort(compute_text_keys(pa.array(texts), seed=0)) % 20
    assert np.mean(topics[1:] == topics[:-1]) > 0.7


@given(
    st.lists(
        st.text(
            st.sampled_from("ab'sΣİ1.é \n\t\x0b\x1c\x85\u00a0\u0301😀"), max_size=30
        ),
        min_size=1,
    )
)
@settings(deadline=None, database=None)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    token_ids, offsets = encoder(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


def test_packed_chunks_reconstruct_documents_and_fill_sequences(spark, path):
    chunks = pack_documents(
        make_df(spark, ROWS),
        path,
        separator_id=1,
        sequence_length=512,
        range_documents=50,
    ).collect()
    documents = []
    for chunk in chunks:
        documents += [(chunk.doc_id, chunk.doc_tokens, [])] if chunk.start == 0 else []
        assert (chunk.start, 4 * chunk.length) == (
            len(documents[-1][2]),
            len(chunk.ids),
        )
        documents[-1][2].extend(np.frombuffer(chunk.ids, "<u4").tolist())
    encodings = Tokenizer.from_file(path).encode_batch(
        [row[1] or "" for row in ROWS], add_special_tokens=False
    )
    expected = Counter(
        (row[0], len(encoding.ids) + 1, (*encoding.ids, 1))
        for row, encoding in zip(ROWS, encodings)
    )
    assert (
        Counter(
            (doc_id, num_tokens, tuple(token_ids))
            for doc_id, num_tokens, token_ids in documents
        )
        == expected
    )

    sequences = [
        list(group) for _, group in groupby(chunks, key=lambda chunk: chunk.sequence_id)
    ]
    assert len(sequences) == len({chunk.sequence_id for chunk in chunks})
    for sequence in sequences:
        assert [chunk.offset for chunk in sequence] == [
            0,
            *np.cumsum([chunk.length for chunk in sequence])[:-1],
        ]
    lengths = [sequence[-1].offset + sequence[-1].length for sequence in sequences]
    docs_per_range = Counter(
        chunk.sequence_id >> 32 for chunk in chunks if chunk.start == 0
    )
    assert max(lengths) == 512 and sum(length < 512 for length in lengths) <= len(
        docs_per_range
    )
    assert max(docs_per_range.values()) < 90
    assert (
        pack_documents(
            make_df(spark, ROWS[::-1], partitions=2), path, 1, 512, 50
        ).collect()
        == chunks
    )


@pytest.mark.parametrize("words, padded", [(3, 4), (4, 16)])
def test_pads_sequence_unless_length_is_power_of_two(spark, path, words, padded):
    chunks_df = pack_documents(
        make_df(spark, [(7, "a " * words)]), path, separator_id=1, sequence_length=16
    )
    (sequence,) = assemble_sequences(chunks_df, pad_id=9, sequence_length=16).collect()
    assert np.frombuffer(sequence.ids, "<u4")[words:].tolist() == [1] + [9] * (
        padded - words - 1
    )
    assert (sequence.length, sequence.doc_ids, sequence.offsets) == (
        words + 1,
        [7],
        [0],
    )


def test_standard_packing_computes_checksums_and_handles_empty_input(spark):
    (chunk,) = build_standard_packing(make_df(spark, [(1, None)])).collect()
    assert (
        chunk.ids_crc32 == zlib.crc32(b"\x01\0\0\0")
        and build_standard_packing(make_df(spark, [])).isEmpty()
    )
