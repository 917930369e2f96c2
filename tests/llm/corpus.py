"""Small synthetic text corpora for the tests."""

import random

import pyarrow as pa

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Extra column names chosen to collide with the operators' output and internal columns.
CONFLICTING_COLUMN_NAMES = [
    "hash",
    "digest",
    "doc",
    "row",
    "size",
    "lot",
    "key",
    "shard",
    "rank",
    "scores",
    "_cell",
    "a.b",
    "node",
]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ré sö".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\n", "a"),
    (None, generate_text("no id", 30), "b"),
    (None, None, None),
    (9004, generate_text("twice", 40), "b"),
    (9004, generate_text("twice", 40), "b"),
    (9005, generate_text("long", 200_000), "a"),
    (9006, "x" * 300_000, "b"),
    (9007, "Ünï 😀 \x00 ΣΑΣ 漢字\u00a0e\u0301 İ <|endoftext|> it's 1984", "é"),
]


def make_df(spark, rows, schema=DOCUMENTS, partitions=3):
    """Build a DataFrame from null-padded rows, adding columns with conflicting names and a map-typed column."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    extras = pa.array([{"k": 1}] * len(table), pa.map_(pa.string(), pa.int64()))
    return spark.createDataFrame(table.append_column("extras", extras)).repartition(
        partitions
    )


def collect_tuples(df, *columns):
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
