import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stridelake.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from stridelake.llm.toxicity import drop_toxic, fit_chain, score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text, collect_tuples

LABELS = pa.schema(
    {
        "doc_id": pa.int64(),
        "insult": pa.int32(),
        "threat": pa.int32(),
        "abuse": pa.int32(),
    }
)

# Placeholder words for two toxicity categories.
INSULTS = ["zork", "zarg", "wug", "yib", "vex", "qat"]
THREATS = ["jolt", "twack", "crux"]


def make_labelled_docs(doc_ids):
    rows, labels = [], []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        words = generate_text(doc_id, rng.randint(10, 300)).split()
        has_insult = rng.random() < 0.2
        has_threat = rng.random() < 0.1
        for word in rng.choices(INSULTS, k=2 * has_insult) + rng.choices(
            THREATS, k=int(has_threat)
        ):
            words.insert(
                rng.randrange(len(words)), rng.choice([word, word.upper() + "!"])
            )
        rows.append((doc_id, " ".join(words)))
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult or has_threat))
        )
    return rows, labels


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a classifier chain whose last category has too few labels to learn word weights and must rely on the first two."""
    rows, labels = make_labelled_docs(range(1500))
    labels = [label if label[0] < 40 else label[:3] for label in labels]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (77_777, 1, 1, 1),
        (9001, 0, None, None),
        (9004, 0, 0, 0),
        (9002,),
    ]
    return fit_chain(
        make_df(spark, rows + EDGE_CASE_ROWS),
        make_df(spark, labels, LABELS),
        LABELS.names[1:],
    )


def test_classifies_held_out_documents_accurately_in_every_category(spark, chain):
    rows, labels = make_labelled_docs(range(2000, 2600))
    scores = sorted(collect_tuples(score_toxicity(make_df(spark, rows), chain)))
    is_correct = (np.array(scores)[:, 2:] > 0.5) == np.array(labels)[:, 1:]
    assert is_correct.mean(axis=0).min() > 0.92 and is_correct[:, :2].mean() > 0.99
    assert min(*chain.held_out["insult"], *chain.held_out["threat"]) > 0.97


def test_later_classifiers_use_earlier_probabilities_as_features(chain):
    assert chain.weights[2][-2] > 1


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, chain):
    docs_df = make_df(
        spark, [*EDGE_CASE_ROWS, (1, f"{generate_text(1, 50_000)} {' '.join(INSULTS)}")]
    )
    filtered_df = drop_toxic(docs_df, chain, reject=["insult", "threat"])
    assert filtered_df.dtypes == docs_df.dtypes and Counter(
        collect_tuples(filtered_df, "doc_id", "text", "source")
    ) == Counter(EDGE_CASE_ROWS)


def test_rejects_nothing_when_fitted_without_labels(spark):
    chain = fit_chain(
        make_df(spark, []), make_df(spark, [], LABELS), ["insult", "threat"]
    )
    assert collect_tuples(score_toxicity(make_df(spark, [(1, "zork")]), chain)) == [
        (1, False, 0.5, 0.5)
    ]
    assert score_toxicity(make_df(spark, []), chain).isEmpty()


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 6))
    labels = (rng.random(500) < sigmoid(features @ np.arange(6))).astype(float)
    weights = fit_logistic(SparseMatrix.of(features), labels, ridge=2)
    assert (
        np.abs(features.T @ (sigmoid(features @ weights) - labels) + 2 * weights).max()
        < 0.1
    )
