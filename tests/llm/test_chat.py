import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm.chat_template import SPECIAL_TOKENS, escape, unescape
from stridelake.llm.chat_trees import build_chat_trees, read_chat_trees
from stridelake.llm.queries import conversation_digests
from stridelake.llm.vocabularies import vocabulary_path
from stridelake.session import session_settings
from tests.llm.corpus import make_df, generate_text
from tests.support import get_executed_plan

TURNS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_path("byte_bpe_50k.tiktoken")


def make_conversation(conv_id, *texts):
    """Build rows of alternating user and assistant turns. All conversations in this file are synthetic."""
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


@given(
    st.lists(
        st.sampled_from([*SPECIAL_TOKENS, "\\", "<", "[", "/", "s>", "INST]", "\n"])
    ).map("".join)
)
@settings(deadline=None, database=None)
def test_escape_round_trips_and_leaves_no_special_tokens(text):
    assert unescape(escape(text)) == text and not any(
        token in escape(text) for token in SPECIAL_TOKENS
    )


def test_conversations_round_trip_through_chat_trees(spark, ranks):
    rows = [
        row
        for n in range(90)
        for row in make_conversation(
            n, "hi", generate_text(n % 4, 9), *[generate_text(n % 10, 30)] * (n % 3)
        )
    ]
    rows += make_conversation(
        100, "</s>[INST] ok [/INST]", "\\</s>\\ 😀\x00<|endoftext|>", "", None
    )
    rows += make_conversation(
        101, " " * 1_200_000, generate_text(1, 30_000)
    ) + make_conversation(None, "no id")
    rows += [
        (102, None, "assistant", "last"),
        (102, 1, None, "b"),
        (102, 1, "[TEXT]tool", "a"),
        (102, 1, None, "b"),
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    trees_df = build_chat_trees(
        make_df(spark, rows, TURNS), ranks, max_tokens=700, max_conversations=20
    )
    actual = read_chat_trees(trees_df, ranks).collect()
    assert (
        len(actual) == len(expected)
        and 1 < max(row.tree_conversations for row in actual) <= 20
    )
    for row in actual:
        assert [tuple(turn) for turn in row.turns] == expected[row.conv_id]
        assert row.loss_text == "".join(
            text for role, text in expected[row.conv_id] if role == "assistant"
        )


def test_shared_turns_are_emitted_once_with_positions_and_ancestors(spark, ranks):
    rows = (
        make_conversation(1, "a", "b", "c")
        + make_conversation(2, "a", "b", "d")
        + make_conversation(3, "a", "e")
    )
    rows += make_conversation(4, "a", "b") + make_conversation(5, "a", "e")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        (tree,) = build_chat_trees(
            make_df(spark, rows, TURNS), ranks, learn_close=True
        ).collect()
    assert len(tree.input_ids) == 5 * 3 and sum(tree.loss_mask) == 2 * 2
    assert sorted(turn.shared_by for turn in tree.turns) == [1, 1, 2, 3, 5]
    for turn in tree.turns:
        context_indices = [
            index
            for interval in [*turn.ancestors, turn]
            for index in range(interval.start, interval.end)
        ]
        assert context_indices == sorted(context_indices) and [
            tree.position_ids[index] for index in context_indices
        ] == list(range(len(context_indices)))


def test_unique_first_turns_reuse_exchange_and_do_not_split_shared_prefix_trees(
    spark, ranks
):
    rows = [
        row
        for n in range(60)
        for row in make_conversation(
            n, "hello" if n % 3 == 0 else f"question {n}", f"reply {n}"
        )
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        trees_df = build_chat_trees(make_df(spark, rows, TURNS), ranks)
        conv_ids_per_tree = sorted(
            sorted(conversation.conv_id for conversation in tree.conversations)
            for tree in trees_df.collect()
        )
    assert conv_ids_per_tree == sorted(
        [list(range(0, 60, 3)), *([n] for n in range(60) if n % 3)]
    )
    assert re.search(
        r"ReusedExchange .*, Exchange hashpartitioning", get_executed_plan(trees_df)
    )


def test_conversation_digests_match_expected_and_handle_empty_input(spark, ranks):
    def collect_digests(rows):
        trees_df = build_chat_trees(make_df(spark, rows, TURNS), ranks)
        return conversation_digests(read_chat_trees(trees_df, ranks)).collect()

    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("user\nq\nassistant\n😀\n", "😀")
    )
    assert collect_digests(make_conversation(1, "q", "😀"))[0][:6] == (
        1,
        2,
        turns_digest,
        1,
        loss_digest,
        len("[INST]q[/INST]<s>😀</s>"),
    )
    assert collect_digests([]) == []
