"""Evaluate models on held-out operations and check normal bands against sigma clipping in plain Python."""

import math
import random
from fractions import Fraction
from statistics import fmean, median, pstdev

import numpy as np
import pytest

from saltwing.operators.normal_bands import compute_normal_bands
from saltwing.plans.learning import jobs
from saltwing.plans.series.jobs import signal_normal_bands
from tests.support import plain
from tests.support.build import START_MS, make_series_row, week, write_dataset
from tests.support.compare import assert_same_rows

TRAINING_ENDS_MS = int(jobs.TRAINING_ENDS.timestamp()) * 1000


def band(values):
    retained = values
    while True:
        mean, threshold = fmean(retained), 3 * np.std(retained) * (1 + 1e-12)
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if len(inliers) == len(retained):
            return (
                len(values),
                len(retained),
                mean,
                pstdev(retained),
                min(retained),
                max(retained),
            )
        retained = inliers


def area_under_roc(predictions):
    positives, negatives = (
        [score for label, score in predictions if label is target_label]
        for target_label in (True, False)
    )
    return fmean(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score in positives
        for neg_score in negatives
    )


def test_normal_bands(spark, dataset):
    points_by_signal = plain.group_by(
        plain.good_points(dataset), lambda point: (point.operation[0], point.id)
    )
    expected = [
        (*group_key, *band([point.reading for point in points]))
        for group_key, points in points_by_signal.items()
    ]
    assert_same_rows(signal_normal_bands(spark, dataset), expected)


@pytest.mark.parametrize("bins", [16, 1 << 16])
def test_normal_bands_are_exact_regardless_of_bin_count(spark, bins):
    rng = random.Random(6)
    readings_by_signal = {
        "bell": [rng.gauss(600, 5) for _ in range(3000)] + [-9999.0] * 3,
        "many cuts": [rng.random() for _ in range(200)]
        + [3.0**power for power in range(12)],
        "huge spike": [2e9 + rng.randrange(3) for _ in range(100)] + [3e38, -1e25],
        "on the limit": [0.0] * 9 + [1.0],
        "constant": [0.25] * 7,
    }
    rows = [
        ("F", name, value)
        for name, values in readings_by_signal.items()
        for value in values
    ]
    bands_df = compute_normal_bands(
        spark.createDataFrame(rows, "fleet string, id string, reading double"),
        bins=bins,
    )
    assert_same_rows(
        bands_df,
        [("F", name, *band(values)) for name, values in readings_by_signal.items()],
    )


def test_usage_clusters(spark, dataset):
    torque_by_operation = plain.group_by(
        (point for point in plain.good_points(dataset) if point.id == "175"),
        lambda p: p.operation,
    )
    expected = []
    for operation, points in torque_by_operation.items():
        values, offsets = sorted(point.reading for point in points), [
            point.offset for point in points
        ]
        q1, q2, q3 = (
            values[math.ceil(Fraction(n, 4) * len(values)) - 1] for n in (1, 2, 3)
        )
        expected.append(
            (*operation, q2, q3 - q1, (max(offsets) - min(offsets)) / 60000)
        )
    clustered_df = jobs.operation_usage_clusters(spark, dataset)
    assert_same_rows(clustered_df.drop("cluster"), expected)
    rows = sorted(clustered_df.collect(), key=lambda row: (row.median_torque, *row[:3]))
    if not rows:
        return

    features = np.array([row[3:6] for row in rows])
    clusters = np.array([row.cluster for row in rows])
    scaled = (features - features.mean(0)) / features.std(0)

    def compute_squared_distances(labels):
        return {
            label: ((scaled - scaled[labels == label].mean(0)) ** 2).sum(1)
            for label in set(labels)
        }

    def compute_squared_errors(labels):
        return np.array(
            [
                compute_squared_distances(labels)[label][index]
                for index, label in enumerate(labels)
            ]
        )

    assert set(clusters) <= {0, 1, 2, 3}
    assert (
        np.mean(
            compute_squared_errors(clusters)
            <= np.min(list(compute_squared_distances(clusters).values()), 0) + 1e-9
        )
        >= 0.98
    )
    assert (
        compute_squared_errors(clusters).sum()
        <= compute_squared_errors(np.arange(len(rows)) * 4 // len(rows)).sum() + 1e-9
    )


def exceedance_examples(dataset):
    """Return the label and mean torque over the preceding minute for each example in the held-out operations."""
    torque_by_operation = plain.group_by(
        (point for point in plain.good_points(dataset) if point.id == "175"),
        lambda p: p.operation,
    )
    examples = {}
    for key, text in plain.get_current_cell_texts(dataset, "X").items():
        key_parts, grade = plain.parse_row_key(key), plain.parse_int(text)
        if key_parts and grade is not None and key_parts[2] >= TRAINING_ENDS_MS:
            recent_readings = [
                point.reading
                for point in torque_by_operation.get(key_parts[:3], [])
                if 0 <= key_parts[4] - point.offset <= 60000
            ]
            if recent_readings:
                examples[plain.upper_hex(key)] = (grade > 0, fmean(recent_readings))
    return examples


def test_exceedance_model_scores_every_holdout_example(spark, dataset):
    rows = jobs.exceedance_model(spark, dataset).collect()
    examples = exceedance_examples(dataset)
    assert sorted(row[:2] for row in rows) == sorted(
        (key, label) for key, (label, _) in examples.items()
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_exceedance_model_auc_meets_mean_torque_baseline(spark, large_sample):
    predictions = [
        (row.label, row.score)
        for row in jobs.exceedance_model(spark, large_sample).collect()
    ]
    assert (
        area_under_roc(predictions)
        >= area_under_roc(exceedance_examples(large_sample).values()) - 0.02
    )


def temperature_examples(dataset):
    points_by_minute = plain.group_by(
        plain.good_points(dataset),
        lambda point: (*point.operation, point.offset // 60000),
    )
    return {
        minute: fmean(point.reading for point in points if point.id == "120")
        for minute, points in points_by_minute.items()
        if {"120", "175"} <= {point.id for point in points}
    }


def test_temperature_model_predicts_every_holdout_minute(spark, dataset):
    predictions_df = jobs.temperature_model(spark, dataset)
    examples = temperature_examples(dataset)
    holdout_rows = [
        (*minute, actual)
        for minute, actual in examples.items()
        if minute[2] >= TRAINING_ENDS_MS
    ]
    assert_same_rows(predictions_df.drop("estimate"), holdout_rows)
    assert all(math.isfinite(row.estimate) for row in predictions_df.collect())


def test_temperature_model_beats_median_baseline(spark, sample):
    baseline = median(
        actual
        for minute, actual in temperature_examples(sample).items()
        if minute[2] < TRAINING_ENDS_MS
    )
    rows = jobs.temperature_model(spark, sample).collect()
    assert (
        median(abs(row.estimate - row.actual) for row in rows)
        <= median(abs(baseline - row.actual) for row in rows) / 3
    )


def test_temperature_predictions_ignore_faulty_target_sensor(spark, tmp_path):
    offsets = range(0, 6_000_000, 60_000)
    torque = [float(n) for n in range(100)]
    training_operation = ("F", "S", START_MS)
    holdout_operation = ("F", "S", TRAINING_ENDS_MS)
    rows = [
        make_series_row(operation, "175", offsets, torque)
        for operation in (training_operation, holdout_operation)
    ]
    # The spike and the stuck sensor readings are synthetic test data.
    rows += [
        make_series_row(
            training_operation,
            "120",
            offsets,
            [1e9] + [300 + 4 * value for value in torque[1:]],
        )
    ]
    rows += [make_series_row(holdout_operation, "120", offsets, [0.0] * 100)]
    predictions = jobs.temperature_model(
        spark, write_dataset(tmp_path, {"param_store": rows})
    ).collect()
    assert [row.estimate for row in sorted(predictions)] == pytest.approx(
        [300 + 4 * value for value in torque], abs=0.1
    )


def test_anomaly_scores_use_per_aircraft_baseline(spark, tmp_path):
    rng = random.Random(8)
    offsets = range(0, 200_000, 5000)
    levels = {
        ("F", sn, START_MS + day): level
        for sn, level in [("cool", 600), ("hot", 610)]
        for day in range(12)
    }
    anomalous_operation = ("F", "cool", START_MS + 5)
    rows = [
        make_series_row(
            operation, "120", offsets, [level + rng.choice([-1, 1]) for _ in offsets]
        )
        for operation, level in (levels | {anomalous_operation: 610}).items()
    ]
    cells = [(plain.row_key(*anomalous_operation, "7", 0), "f", "X", week(0), "2")]
    dataset = write_dataset(tmp_path, {"param_store": rows, "event_store": cells})
    top = min(jobs.operation_anomaly_scores(spark, dataset).collect())
    assert (top[1:4], top.top_signal, top.top_trait, top.exceedances) == (
        anomalous_operation,
        "120",
        "level",
        1,
    )


def test_anomaly_scores_rank_every_operation_with_points(spark, dataset):
    stored_rows = plain.stored_series_rows(dataset)
    chunks = [
        row
        for row in stored_rows
        if plain.parse_row_key(row.row_key) and plain.decode_points(row)
    ]
    rows = sorted(jobs.operation_anomaly_scores(spark, dataset).collect())
    assert sorted(row[1:4] for row in rows) == sorted(
        {plain.parse_row_key(row.row_key)[:3] for row in chunks}
    )
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows if math.isfinite(row.score)), reverse=True
    )
