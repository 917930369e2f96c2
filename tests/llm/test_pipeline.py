from collections import Counter

import pyarrow as pa

import corpus_pipeline
from stridelake.llm.queries import read_table
from stridelake.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_df,
    generate_text,
    collect_tuples,
)

LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})


def write_tables(spark, data_dir, rows, labels):
    make_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, labels, LABELS).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "zork" is a placeholder for a toxic word.
    clean_rows = [
        (doc_id, generate_text(doc_id, 150), "abcd"[doc_id % 4])
        for doc_id in range(200)
    ]
    toxic_rows = [
        (doc_id, generate_text(doc_id, 150) + " zork", "a")
        for doc_id in range(200, 260)
    ]
    duplicate_rows = [
        (300, clean_rows[0][1], "a"),
        (301, apply_random_edits(clean_rows[1][1], 1, 1), "a"),
    ]
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id in range(0, 260, 2)]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean_rows + toxic_rows + duplicate_rows + EDGE_CASE_ROWS,
        labels,
    )

    df, ids_by_stage = read_table(spark, data_dir), {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, df = df, materialize(stage(spark, df, data_dir))
        assert name == "packing" or df.dtypes == input_df.dtypes
        ids_by_stage[name] = Counter(
            row[0]
            for row in collect_tuples(
                df.filter("start = 0") if name == "packing" else df, "doc_id"
            )
        )

    assert ids_by_stage["toxicity"] == Counter(
        row[0] for row in clean_rows + duplicate_rows + EDGE_CASE_ROWS
    )
    assert ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"] == Counter(
        [0, 9001, None, 9004]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == Counter(
        [301, 9003]
    )
    assert (
        ids_by_stage["mixing"].keys() <= ids_by_stage["near_dedup"].keys()
        and max(ids_by_stage["mixing"].values()) == 2
    )
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
