"""Tests for models and approximate aggregates against exact results, synthetic patterns and held-out labels."""

import bisect
import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stridelake.activity.motion import estimate_active_users
from stridelake.activity.queries import approx_active_users
from stridelake.audits.queries import approx_sensor_quantiles
from stridelake.audits.readings import estimate_sensor_quantiles
from stridelake.functions.instants import DAY, HOUR
from stridelake.models import anomalies, distance, positions, queries, steps
from stridelake.plans.zones import matched_readings, trusted_serials
from stridelake.schemas import MOTION, TRAINING
from stridelake.sources.lake import Lake
from stridelake.sources.landing import CUTOFF
from stridelake.sql_definitions import load_sql_definition, with_zone_ctes
from stridelake.streaming.queries import stream_step_scoring
from tests.support import (
    assert_same_rows,
    customer,
    make_df,
    get_executed_plan,
    read_rows,
    run_sql,
)

VALID_MATCHES = (
    "FROM matches WHERE distancefromobject BETWEEN 0 AND 4000 AND magnitude IS NOT NULL"
)


def select(input_dir, statement):
    return run_sql(with_zone_ctes(statement), input_dir)[1]


def run_sql_definition(input_dir, package, name):
    return run_sql(load_sql_definition(package, name), input_dir)[1]


def make_match_row(timestamp, object_distance, x, y=0.0, z=0.0, user="a"):
    return (timestamp, "S", object_distance, timestamp, user, x, y, z)


def on_unit_sphere(t):
    return math.cos(t) * math.cos(t * t), math.sin(t) * math.cos(t * t), math.sin(t * t)


def compute_holdout_macro_recall(scored_rows, input_dir):
    labels_sql = "SELECT user_, timestamp_, max(isstep) FROM step_labels WHERE isstep IN (0, 1) GROUP BY ALL"
    holdout_labels = {
        (user, timestamp): label
        for user, timestamp, label in select(input_dir, labels_sql)
        if timestamp >= CUTOFF
    }
    label_pairs = [
        (holdout_labels.get((row.user_, row.timestamp_)), row.predicted_step)
        for row in scored_rows
    ]
    return np.mean(
        [
            np.mean(
                [
                    predicted == label
                    for actual, predicted in label_pairs
                    if actual == label
                ]
            )
            for label in (0, 1)
        ]
    )


def test_step_classifier_scores_all_holdout_examples_with_high_recall(
    spark, sample_dir
):
    scored_rows = queries.step_classifier(spark, sample_dir).collect()
    examples_sql = f"SELECT DISTINCT accelerometer_user, sensorreadingtime, distancefromobject, x, y, z {VALID_MATCHES}"
    assert_same_rows(
        [row[:6] for row in scored_rows],
        select(sample_dir, f"{examples_sql} AND sensorreadingtime >= {CUTOFF}"),
    )
    assert all(
        0 <= row.step_probability <= 1
        and row.predicted_step == (row.step_probability >= 0.5)
        for row in scored_rows
    )
    assert compute_holdout_macro_recall(scored_rows, sample_dir) > 0.9


def test_steps_are_detected_from_phone_features_only(spark, sample_dir):
    assert (
        compute_holdout_macro_recall(
            stream_step_scoring(spark, sample_dir).collect(), sample_dir
        )
        > 0.9
    )


def test_stream_scores_every_valid_reading(spark, any_dir):
    valid_readings_sql = "SELECT timestamp_, user_, x, y, z FROM trusted_readings WHERE timestamp_ + magnitude IS NOT NULL"
    scored_df = stream_step_scoring(spark, any_dir)
    assert_same_rows(
        scored_df.filter("predicted_step IN (0, 1)").drop("predicted_step"),
        select(any_dir, valid_readings_sql),
    )


def test_holdout_labels_are_only_used_for_recall(spark):
    alternating_rows = [
        make_match_row(t, 100 + 300 * (t % 2), 13.0 - 4 * (t % 2)) for t in range(40)
    ]
    matches_df = make_df(
        spark, [*alternating_rows, make_match_row(50, 0, 1e200)], TRAINING
    )

    def classify(flip_holdout):
        lake = Lake.scratch(spark)
        labels_df = make_df(
            spark,
            [("a", t, (t + 1 + (flip_holdout and t >= 30)) % 2) for t in range(40)],
            "step_labels",
        )
        return steps.classify_later_steps(
            lake, matches_df, labels_df, cutoff=30
        ), lake.table("step_recall")

    (baseline_df, baseline_recall_df), (flipped_df, flipped_recall_df) = classify(
        False
    ), classify(True)
    assert_same_rows(baseline_df, flipped_df)
    assert_same_rows(baseline_recall_df, [(0, 5, 1.0), (1, 5, 1.0)])
    assert_same_rows(flipped_recall_df, [(0, 5, 0.0), (1, 5, 0.0)])


def test_scores_match_saved_model_probabilities(spark, lake):
    readings_df = make_df(
        spark, [("a", t, 8 + t / 5, 0.0, 0.0) for t in range(30)], MOTION
    )
    labels_df = make_df(
        spark, [("a", t, int(t + t % 3 * 4 > 20)) for t in range(30)], "step_labels"
    )
    model = steps.load_step_model(
        spark,
        steps.train_step_model(lake, readings_df, labels_df, steps.PHONE_FEATURES, 30),
    )
    expected = {
        row.timestamp_: row.probability[1]
        for row in model.transform(readings_df).collect()
    }
    scores_df = steps.score_steps(readings_df, model).select(
        "timestamp_", "step_probability"
    )
    assert dict(scores_df.collect()) == pytest.approx(expected, abs=1e-6)


def test_no_model_is_trained_on_single_class(spark, lake):
    matches_df = make_df(
        spark, [make_match_row(t, 100, 12.0) for t in range(4)], TRAINING
    )
    labels_df = make_df(
        spark, [("a", 0, 1), ("a", 0, 0), ("a", 1, 7), ("a", 3, 0)], "step_labels"
    )
    assert steps.classify_later_steps(lake, matches_df, labels_df, cutoff=2).isEmpty()
    assert_same_rows(
        steps.score_steps(matches_df, None).select("predicted_step"), [(0,)] * 4
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_distance_model_matches_least_squares_fit(spark, request, folder):
    folder = request.getfixturevalue(folder)
    columns = "sensorreadingtime, distancefromobject, 1, x, y, z, magnitude"
    rows = np.array(
        select(folder, f"SELECT {columns} {VALID_MATCHES} AND magnitude <= 20")
    )
    train = rows[rows[:, 0] < CUTOFF]
    test = rows[rows[:, 0] >= CUTOFF]
    coefficients = np.linalg.lstsq(train[:, 2:], train[:, 1])[0]
    rmses = [
        math.sqrt(np.mean((test[:, 1] - predicted) ** 2))
        for predicted in (test[:, 2:] @ coefficients, train[:, 1].mean())
    ]
    assert_same_rows(
        queries.distance_regression(spark, folder),
        [(*coefficients, len(train), len(test), *rmses)],
    )


@pytest.mark.parametrize(
    ("axes", "cutoff", "known"),
    [
        (
            lambda t: (t * 0.1, t * 0.2 + 0.3, t % 3),
            8,
            "train_rows test_rows baseline_rmse",
        ),
        (lambda t: (t, t * t % 7, 0.1), 8, "train_rows test_rows baseline_rmse"),
        (on_unit_sphere, 8, "train_rows test_rows baseline_rmse"),
        (lambda t: (t, t * t % 7, t % 3), 4, "train_rows test_rows baseline_rmse"),
        (lambda t: (t, t * t % 7, t % 3), 0, "train_rows test_rows"),
        (
            lambda t: (t, t * t % 7, t % 3),
            99,
            " ".join([*distance.COEFFICIENTS, "train_rows test_rows"]),
        ),
    ],
    ids=[
        "dependent axes",
        "constant axis",
        "constant magnitude",
        "too few rows",
        "no training rows",
        "no test rows",
    ],
)
def test_distance_model_returns_null_for_undefined_values(
    spark, lake, axes, cutoff, known
):
    matches_df = make_df(
        spark,
        [make_match_row(t, t * 37 % 11, *map(float, axes(t))) for t in range(10)],
        TRAINING,
    )
    (row,) = distance.fit_distance_model(lake, matches_df, cutoff).collect()
    assert [
        name for name, value in row.asDict().items() if value is not None
    ] == known.split()
    assert lake.table("distance_model").collect() == [row]


def test_correlation_is_null_for_constant_column(spark):
    rows = distance.correlations(
        make_df(
            spark, [make_match_row(t, t, 0.1, float(t)) for t in range(7)], TRAINING
        )
    ).collect()
    correlation = {(row.column_a, row.column_b): row.correlation for row in rows}
    assert correlation["distancefromobject", "x"] is None
    assert correlation["distancefromobject", "y"] == pytest.approx(1)


def test_four_position_clusters_explain_most_variance(spark, sample_dir):
    rows = queries.phone_position_clusters(spark, sample_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        run_sql_definition(sample_dir, "models", "window_means"),
    )
    centroids = dict(sorted({(row.cluster_id, row[6:]) for row in rows}))
    assert list(centroids) == [0, 1, 2, 3]
    points = np.array([row[2:5] for row in rows])
    squared_distances = (
        (points[:, None] - np.array(list(centroids.values()))) ** 2
    ).sum(axis=2)
    assert squared_distances.argmin(axis=1).tolist() == [row.cluster_id for row in rows]
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 4])
def test_cluster_count_does_not_exceed_distinct_points(spark, distinct_points):
    x_values = [float(value) for value in range(distinct_points)] + [0.0] * 20 * bool(
        distinct_points
    )
    valid_readings = [
        ("a", window * 10_000 + offset, x, 0.0, 0.0)
        for window, x in enumerate(x_values, -2)
        for offset in range(10)
    ]
    motion_df = make_df(
        spark,
        [*valid_readings, ("a", 5, math.nan, 0.0, 0.0), ("a", None, 1.0, 0.0, 0.0)],
        "accelerometer_landing",
    )
    rows = positions.cluster_phone_positions(
        motion_df, make_df(spark, [customer("a")], "customer_landing")
    ).collect()
    assert (
        len(rows) == len(x_values)
        and len({row.cluster_id for row in rows}) == distinct_points
    )
    assert all(row.centre_x == row.mean_x for row in rows)


def test_clustering_tolerates_corrupt_axis_values(spark):
    x_values = [1e200, -1e308, 0.0, 1.0, 2.0, 3.0]
    readings = [
        ("a", window * 10_000 + offset, x, 0.0, 0.0)
        for window, x in enumerate(x_values)
        for offset in range(10)
    ]
    motion_df = make_df(spark, readings, "accelerometer_landing")
    rows = positions.cluster_phone_positions(
        motion_df, make_df(spark, [customer("a")], "customer_landing")
    ).collect()
    assert len(rows) == len(x_values) and {row.centre_x for row in rows} == {
        0.0,
        1.0,
        2.0,
        3.0,
    }


def test_injected_anomalous_sessions_rank_first_per_customer(spark, lake):
    rng = random.Random(5)

    def generate_session(user, hour, amplitude, pace=1.3):
        for i in range(40):
            wave = math.sin(i * pace)
            object_distance = round(300 - 150 * wave + rng.gauss(0, 9))
            yield make_match_row(
                hour * HOUR + i * 200,
                object_distance,
                9.8 + amplitude * wave + rng.gauss(0, 0.2),
                user=user,
            )

    baseline_amplitudes = {
        "gentle": 1.0,
        "brisk": 4.0,
        "steady": 2.0,
        "unremarkable": 3.0,
    }
    rows = [
        row
        for user, amplitude in baseline_amplitudes.items()
        for hour in range(30)
        for row in generate_session(user, hour, amplitude)
    ]
    rows += [
        *generate_session("gentle", 77, 4.0),
        *generate_session("brisk", 77, 1.0),
        *generate_session("steady", 77, 2.0, pace=0.7),
    ]
    rows += [
        *generate_session("newcomer", 0, 2.5),
        make_match_row(5, None, 1.0),
        make_match_row(6, 300, math.nan),
        make_match_row(7, 300, 1e200),
    ]
    ranked_rows = anomalies.rank_sessions(
        lake, make_df(spark, rows, TRAINING)
    ).collect()
    assert len(ranked_rows) == 125
    (unscored,) = (row for row in ranked_rows if row.anomaly_score is None)
    assert (unscored.reading_count, unscored.faulty_readings, unscored.force) == (
        1,
        1,
        None,
    )
    flagged = {
        (row.user_, row.session_start, row.anomaly_rank)
        for row in ranked_rows
        if row.is_anomaly
    }
    assert flagged == {(user, 77 * HOUR, 1) for user in ("gentle", "brisk", "steady")}
    assert lake.table("stepping_profiles").count() == 5


def test_sessions_flagged_by_coaches_have_higher_anomaly_scores(
    spark, lake, sample_dir
):
    table_names = [
        "step_trainer_followup",
        "accelerometer_followup",
        "customer_landing",
        "session_reviews",
    ]
    input_dir = Path(sample_dir).with_name("sf0.1")
    trainer_df, motion_df, customers_df, reviews_df = (
        spark.read.parquet(f"{input_dir}/{name}.parquet") for name in table_names
    )
    ranked_df = anomalies.rank_sessions(
        lake, matched_readings(trainer_df, motion_df, trusted_serials(customers_df))
    )
    reviewed_rows = (
        ranked_df.join(reviews_df, "user_")
        .filter("timestamp_ BETWEEN session_start AND session_end")
        .dropna()
        .collect()
    )
    normal_scores, anomalous_scores = (
        np.array([row.anomaly_score for row in reviewed_rows if row.isunusual == label])
        for label in (0, 1)
    )
    assert np.mean(anomalous_scores[:, None] > normal_scores) > 0.85


def test_sessions_are_ranked_by_anomaly_score_per_customer(spark, any_dir):
    ranked_rows = (
        queries.motion_anomaly_model(spark, any_dir)
        .orderBy("user_", "anomaly_rank")
        .collect()
    )
    assert [(sum(row.reading_count for row in ranked_rows),)] == select(
        any_dir, f"SELECT count(*) {VALID_MATCHES}"
    )
    for row in ranked_rows:
        assert (row.anomaly_score is None) == (
            row.pace is None or row.reading_count - row.faulty_readings < 10
        )
    for user in {row.user_ for row in ranked_rows}:
        user_sessions = [
            row
            for row in ranked_rows
            if row.user_ == user and row.anomaly_score is not None
        ]
        assert [row.anomaly_rank for row in user_sessions] == list(
            range(1, len(user_sessions) + 1)
        )
        scores = [row.anomaly_score for row in user_sessions]
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )


def test_active_user_estimates_are_exact_at_low_cardinality(spark, any_dir):
    assert_same_rows(
        approx_active_users(spark, any_dir),
        run_sql_definition(any_dir, "activity", "exact_active_users"),
    )


def test_active_user_estimates_are_accurate_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    motion_df = spark.range(150_000).selectExpr(
        "CAST(id AS STRING) AS user_", f"id % 2 * {DAY} AS timestamp_"
    )
    customers_df = motion_df.select(
        col("user_").alias("email"), lit(1).alias("sharewithresearchasofdate")
    )
    estimates = [
        [
            tuple(row)[2:]
            for row in estimate_active_users(readings_df, customers_df)
            .orderBy("reading_day")
            .collect()
        ]
        for readings_df in (motion_df, motion_df.union(motion_df).repartition(5))
    ]
    assert estimates[0] == estimates[1]
    assert np.array(estimates[0]) == pytest.approx(
        np.array([(75_000, 75_000), (75_000, 150_000)]), rel=0.03
    )


def test_quantile_sketch_does_not_coalesce_input_partitions(spark):
    values_df = spark.range(0, 2_000_000, numPartitions=100).select(
        (col("id") * 7919 % 2_000_000).alias("value")
    )
    trainer_df = values_df.toDF("distancefromobject")
    estimates_df = estimate_sensor_quantiles(make_df(spark, [], MOTION), trainer_df)
    assert "Coalesce" not in get_executed_plan(estimates_df)
    assert all(
        abs(row.estimate - 20_000 * row.percent_point) <= 1000
        for row in estimates_df.collect()
    )


def test_quantiles_are_within_rank_error_bound(spark, any_dir):
    table_by_column = dict.fromkeys("xyz", "accelerometer_landing") | {
        "distancefromobject": "step_trainer_landing"
    }
    estimates = (
        approx_sensor_quantiles(spark, any_dir).orderBy("percent_point").collect()
    )
    for column, table in table_by_column.items():
        non_null_values = (
            row[column] for row in read_rows(any_dir, table) if row[column] is not None
        )
        values = sorted(filter(math.isfinite, non_null_values))
        column_estimates = [row for row in estimates if row.column_name == column]
        assert [row.percent_point for row in column_estimates] == (
            [1, 5, 25, 50, 75, 95, 99] if values else []
        )
        assert [row.estimate for row in column_estimates] == sorted(
            row.estimate for row in column_estimates
        )
        for row in column_estimates:
            min_rank = bisect.bisect_left(values, row.estimate) + 1
            max_rank = bisect.bisect_right(values, row.estimate)
            tolerance = 0.001 * len(values) + 1
            assert row.value_count == len(values) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= row.percent_point * len(values) / 100
                <= max_rank + tolerance
            )
