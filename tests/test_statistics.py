"""Tests comparing sketches with exact counts, and models with baselines on held-out rooms."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from roomloom.jobs import JOB_GROUPS, JOBS
from tests import odd_tables
from tests.comparing import assert_same_rows, run_sql

ROOM_RUN_KEY_COLUMNS = ["run_id", "propertycode", "functionroomid"]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_job_to_pandas(spark, job_name, *folders):
    return JOBS[job_name](spark, *folders).toArrow().to_pandas()


def ascii_lower(names):
    return names.map(lambda name: name.encode().lower().decode(), na_action="ignore")


def assert_frames_equal_unordered(actual_df, expected_df):
    columns = list(expected_df.columns)
    sorted_dfs = (
        df[columns].sort_values(columns, ignore_index=True)
        for df in (actual_df, expected_df)
    )
    pd.testing.assert_frame_equal(*sorted_dfs, check_dtype=False)


@pytest.mark.parametrize("job", JOB_GROUPS["statistics"])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_approx_frequent_values_are_within_error_bounds(spark, data_dir):
    setups_df = run_sql(
        "SELECT * EXCLUDE run_id FROM room_setups", data_dir
    ).to_pandas()
    exact_counts = setups_df.melt().value_counts()
    total_rows = len(setups_df)
    actual_df = run_job_to_pandas(spark, "approx_frequent_values", data_dir)
    actual_df = actual_df.set_index(["column_name", "raw_value"])
    assert set(exact_counts[exact_counts >= 0.01 * total_rows].index) <= set(
        actual_df.index
    )
    assert (exact_counts[actual_df.index] >= 0.005 * total_rows).all()
    assert (
        abs(exact_counts[actual_df.index] - actual_df.count_estimate)
        <= 0.005 * total_rows
    ).all()
    assert (actual_df.total_rows == total_rows).all()


def test_capacity_model_halves_median_baseline_error(spark, sample_dir):
    labeled_df = run_job_to_pandas(
        spark, "estimate_setup_capacity", sample_dir
    ).dropna()
    train_df = labeled_df[~labeled_df.held_out]
    held_out_df = labeled_df[labeled_df.held_out]
    medians = train_df.groupby("setup_name").capacity.median()
    baseline = held_out_df.setup_name.map(medians).fillna(train_df.capacity.median())

    def median_relative_error(predictions):
        return (abs(predictions - held_out_df.capacity) / held_out_df.capacity).median()

    assert len(held_out_df) >= 50
    assert (
        median_relative_error(held_out_df.estimate)
        <= median_relative_error(baseline) / 2
    )


def test_layout_classifier_outperforms_majority_class_baseline(spark, sample_dir):
    labeled_df = run_job_to_pandas(spark, "classify_setup_type", sample_dir).dropna(
        subset="layout"
    )
    majority_class = labeled_df[~labeled_df.held_out].layout.mode()[0]
    held_out_df = labeled_df[labeled_df.held_out]
    assert len(held_out_df) >= 200
    accuracy = (held_out_df.predicted_layout == held_out_df.layout).mean()
    assert accuracy >= (held_out_df.layout == majority_class).mean() + 0.25


def write_small_catalogue(folder, sizes, setups=()):
    """Write the input tables for a catalogue with a single export run.

    `sizes` holds one (area, occupancy) pair per room, whose index is the room ID.
    `setups` holds (room_id, name, capacity) tuples.
    """

    def make_row(room_id, **values):
        string_values = {
            name: str(value)
            for name, value in {"functionroomid": room_id, **values}.items()
        }
        return {"run_id": 1, "propertycode": "P", "record_id": room_id, **string_values}

    tables = {
        "export_runs": [{"run_id": 1, "extracted_at": datetime(2024, 1, 1)}],
        "room_headers": [
            make_row(room_id, areainsquarefeet=area, maxmumoccupancy=occupancy)
            for room_id, (area, occupancy) in enumerate(sizes)
        ],
        "room_setups": [
            make_row(
                room_id, functionroomsetuptypename=name, setuptypecapacity=capacity
            )
            for room_id, name, capacity in setups
        ],
    }
    return odd_tables.write(folder, tables)


@pytest.mark.parametrize(
    ("name", "target", "altered"),
    [
        ("estimate_setup_capacity", "capacity", ("a", 999)),
        ("classify_setup_type", "layout", ("z", 10)),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path, name, target, altered
):
    def train_and_predict(held_out_setup):
        setups = [
            (n, "ab"[n % 2], 10 + n) if n % 5 else (n, *held_out_setup)
            for n in range(40)
        ]
        input_dir = write_small_catalogue(
            tmp_path / str(hash(held_out_setup)), [(100, 20)] * 40, setups
        )
        return JOBS[name](spark, input_dir).drop(target).toArrow()

    assert_same_rows(train_and_predict(altered), train_and_predict(("a", 10)))


@pytest.mark.parametrize("name", ["estimate_setup_capacity", "classify_setup_type"])
@pytest.mark.parametrize("rooms", [1, 2])
def test_models_predict_given_at_least_one_training_row(spark, tmp_path, name, rooms):
    input_dir = write_small_catalogue(
        tmp_path, [(100, 20)] * rooms, [(0, "unseen", 5), (1, "seen", 7)]
    )
    assert [row[-1] is not None for row in JOBS[name](spark, input_dir).collect()] == [
        rooms > 1
    ] * rooms


def test_classifier_class_count_is_bounded_for_high_cardinality_labels(spark, tmp_path):
    setups = [(n % 40, f"name {n}", n) for n in range(20_000)]
    input_dir = write_small_catalogue(tmp_path / "data", [(100, 20)] * 40, setups)
    predictions_df = JOBS["classify_setup_type"](
        spark, input_dir, str(tmp_path), training_rows=300
    )
    assert predictions_df.where("predicted_layout IS NOT NULL").count() == len(setups)
    (model_path,) = (tmp_path / "layout_models").iterdir()
    assert PipelineModel.load(str(model_path)).stages[-1].numClasses == 300


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_segment_count_matches_distinct_points_up_to_limit(spark, tmp_path, distinct):
    sizes = [(100 + n, 10) for n in range(distinct - 1)] + [(1e9, 10)] * 50
    random.Random(0).shuffle(sizes)
    actual_df = run_job_to_pandas(
        spark, "room_segments", write_small_catalogue(tmp_path, sizes)
    )
    assert set(actual_df.segment) == set(range(1, min(distinct, 5) + 1))
