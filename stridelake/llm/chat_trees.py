"""Format conversations as prefix trees, so that shared leading turns are trained on only once.

Conversations are range-partitioned and sorted by their turn hashes. That order is a depth-first traversal of the
prefix tree, so each task builds trees from a stream, and a hot prefix is spread over as many tasks and trees as needed.
A conversation whose first turn occurs nowhere else forms its own tree, so it skips the sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stridelake.llm.arrays import Batches
from stridelake.llm.chat_template import ChatTokenizer, Turn, parse, unescape
from stridelake.llm.vocabularies import broadcast_vocabulary
from stridelake.llm.words import cast_id_to_long, sanitize_text
from stridelake.operators.sieve import split_by_bloom_filter

_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_NODE_TYPE = pa.struct(
    _INTERVAL_FIELDS
    | {"ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)), "shared_by": pa.int32()}
)
TREE_SCHEMA = pa.schema(
    {
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "turns": pa.list_(_NODE_TYPE),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_turn": pa.int32()})
        ),
    }
)
CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "n_tokens": pa.int64(),
        "tree_conversations": pa.int64(),
    }
)

_ROWS_PER_BATCH = 128


class _PrefixTreeBuilder:
    """Builds a prefix tree by extending its last branch. `path` holds that branch as (turn, node index) pairs."""

    def __init__(self) -> None:
        self.row: dict[str, list] = {name: [] for name in TREE_SCHEMA.names}
        self.path: list[tuple[Turn, int]] = []

    def shared_turns(self, turns: list[Turn]) -> int:
        mismatches = (
            depth
            for depth, ((path_turn, _), turn) in enumerate(zip(self.path, turns))
            if path_turn != turn
        )
        return next(mismatches, min(len(self.path), len(turns)))

    def _grow(self, turn: Turn, ids: list[int], mask: list[bool]) -> None:
        start = len(self.row["input_ids"])
        position = 0
        ancestors = []
        if self.path:
            parent = self.row["turns"][self.path[-1][1]]
            position = self.row["position_ids"][parent["end"] - 1] + 1
            ancestors = _visible(parent)
        self.path.append((turn, len(self.row["turns"])))
        self.row["turns"].append(
            {
                "start": start,
                "end": start + len(ids),
                "ancestors": ancestors,
                "shared_by": 0,
            }
        )
        self.row["input_ids"] += ids
        self.row["position_ids"] += range(position, position + len(ids))
        self.row["loss_mask"] += mask

    def add(
        self,
        conv_id: int | None,
        prefix_len: int,
        suffix: list[tuple[Turn, list[int], list[bool]]],
    ) -> None:
        del self.path[prefix_len:]
        for encoded_turn in suffix:
            self._grow(*encoded_turn)
        for _, node_index in self.path:
            self.row["turns"][node_index]["shared_by"] += 1
        self.row["conversations"].append(
            {"conv_id": conv_id, "last_turn": self.path[-1][1]}
        )


def _visible(turn: dict) -> list[dict]:
    """Return the token intervals of a turn and its ancestors, merging adjacent intervals."""
    intervals = list(turn["ancestors"])
    start = turn["start"]
    if intervals and intervals[-1]["end"] == start:
        start = intervals.pop()["start"]
    return [*intervals, {"start": start, "end": turn["end"]}]


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _turn_hash(turn: Column) -> Column:
    return xxhash64(turn["role"], turn["text"])


def _sort_depth_first(df: DataFrame) -> DataFrame:
    """Group turns into conversations, ordered so that those with a common prefix are adjacent."""
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role"),
        sanitize_text("text"),
    )
    duplicate_hashes = (
        df.groupBy(_turn_hash(turn).alias("opening")).count().where(col("count") > 1)
    )
    conversations = df.groupBy(cast_id_to_long("conv_id")).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    candidates, unique = split_by_bloom_filter(
        conversations.withColumn("opening", _turn_hash(col("turns")[0])),
        duplicate_hashes,
        ["opening"],
    )
    keyed = candidates.withColumn("path", transform("turns", _turn_hash))
    ordered = (
        keyed.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
    )
    return ordered.unionByName(unique).select("conv_id", "turns.role", "turns.text")


def build_chat_trees(
    df: DataFrame,
    rank_file_path: str,
    max_tokens: int = 16_384,
    max_conversations: int = 1024,
    learn_close: bool = False,
) -> DataFrame:
    """Build prefix trees from the conversations in `df` (conv_id, turn, role, text), one row per tree.

    `input_ids` holds each shared turn once, depth-first, and `position_ids` are positions within each conversation.
    `loss_mask` covers assistant text, plus its closing token if `learn_close` is set. Each entry of `turns` has its
    `start` and `end`, the intervals of its `ancestors` (the only other tokens it may attend to), and `shared_by`, the
    number of conversations that contain it, for loss weighting. Each entry of `conversations` has its `conv_id` and
    `last_turn`.

    A tree is emitted before it exceeds `max_tokens` or `max_conversations`, and at the end of a partition.
    Conversations are never split, so each must fit in task memory; an oversized one gets its own tree. Null roles and
    texts are treated as empty. Turns are ordered by number, nulls last, with ties broken by role and text; duplicate
    rows become repeated turns. Rows with a null `conv_id` form one conversation. Other columns are ignored, and empty
    input produces no trees.
    """
    rank_file = broadcast_vocabulary(df.sparkSession, rank_file_path)

    def build_trees(batches: Batches) -> Iterator[dict]:
        tokenizer = ChatTokenizer(rank_file.value)
        tree = _PrefixTreeBuilder()

        def encode(turn: Turn) -> tuple[Turn, list[int], list[bool]]:
            (open_ids, text_ids, close_ids), in_loss = (
                tokenizer.encode(*turn),
                turn[0] == "assistant",
            )
            mask = (
                [False] * len(open_ids)
                + [in_loss] * len(text_ids)
                + [in_loss and learn_close] * len(close_ids)
            )
            return turn, open_ids + text_ids + close_ids, mask

        for batch in batches:
            for conv_id, roles, texts in zip(*batch.columns):
                turns = list(zip(roles.as_py(), texts.as_py()))
                prefix_len = tree.shared_turns(turns)
                suffix = [encode(turn) for turn in turns[prefix_len:]]
                num_tokens = len(tree.row["input_ids"]) + sum(
                    len(ids) for _, ids, _ in suffix
                )
                is_full = (
                    num_tokens > max_tokens
                    or len(tree.row["conversations"]) >= max_conversations
                )
                if tree.path and (is_full or not prefix_len):
                    yield tree.row
                    tree, prefix_len, suffix = (
                        _PrefixTreeBuilder(),
                        0,
                        [encode(turn) for turn in turns[:prefix_len]] + suffix,
                    )
                tree.add(conv_id.as_py(), prefix_len, suffix)
        if tree.path:
            yield tree.row

    ordered = _sort_depth_first(df)
    return ordered.mapInArrow(
        lambda batches: _to_record_batches(build_trees(batches), TREE_SCHEMA),
        from_arrow_schema(TREE_SCHEMA),
    )


def read_chat_trees(trees: DataFrame, rank_file_path: str) -> DataFrame:
    """Decode each conversation as a model would see it, from the token ids that its last turn may attend to.

    Each row has the `conv_id`, the `formatted` text, the `turns` parsed from it, the unescaped `loss_text` selected by
    the loss mask, `n_tokens`, and `tree_conversations`, the number of conversations in its tree.
    """
    rank_file = broadcast_vocabulary(trees.sparkSession, rank_file_path)

    def decode_trees(batches: Batches) -> Iterator[dict]:
        tokenizer = ChatTokenizer(rank_file.value)
        for batch in batches:
            for ids, mask, turns, conversations in zip(*batch.columns):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                for conversation in conversations.as_py():
                    intervals = _visible(turns[conversation["last_turn"]].as_py())
                    indices = np.concatenate(
                        [
                            np.arange(interval["start"], interval["end"])
                            for interval in intervals
                        ]
                    )
                    formatted = tokenizer.decode(ids[indices].tolist())
                    yield {
                        "conv_id": conversation["conv_id"],
                        "formatted": formatted,
                        "turns": parse(formatted),
                        "loss_text": unescape(
                            tokenizer.decode(ids[indices[mask[indices]]].tolist())
                        ),
                        "n_tokens": len(indices),
                        "tree_conversations": len(conversations),
                    }

    projected = trees.select("input_ids", "loss_mask", "turns", "conversations")
    schema = from_arrow_schema(CONVERSATION_SCHEMA)
    return projected.mapInArrow(
        lambda batches: _to_record_batches(decode_trees(batches), CONVERSATION_SCHEMA),
        schema,
    )
