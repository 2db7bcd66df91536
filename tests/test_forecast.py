"""Test the congestion forecast: its baseline, holdout accuracy and absence of data leakage."""

import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pytest import approx

from streetflux.operators.medians import group_medians
from streetflux.plans.forecast import congestion_forecast
from tests.hostile import write_fuzzed_copy
from tests.support import (
    assert_rows,
    assert_same_table,
    run_sql_statement,
    read_input_table,
    append_input_file,
    sorted_rows,
    setting,
)


def test_group_medians_are_exact_when_one_group_spans_many_tasks(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"key": rng.integers(0, 300, 3_000), "value": rng.normal(size=3_000).round(2)}
    )
    pdf.loc[:1_000, "key"] = -1
    df = spark.createDataFrame(pa.table(pdf)).selectExpr(
        "nullif(key, -1) AS key", "value"
    )
    expected = [
        (None if key < 0 else key, median)
        for key, median in pdf.groupby("key")["value"].median().items()
    ]
    with setting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(group_medians(df, ["key"], "value"), expected)


def test_forecast_outperforms_baseline_on_holdout_days(spark, small_data, tmp_path):
    result = congestion_forecast(spark, small_data, str(tmp_path)).toArrow()
    assert_same_table(
        result.select(range(5)), run_sql_statement(small_data, "usual_congestion")
    )
    pdf = result.to_pandas()
    errors = [
        (pdf[name] - pdf["congestion_index"]).abs().mean()
        for name in ("predicted_index", "baseline_index")
    ]
    assert errors[0] <= 0.85 * errors[1]
    assert list(pd.read_parquet(tmp_path / "forecast_errors").iloc[0]) == approx(
        [len(pdf), *errors]
    )
    grades = np.searchsorted(
        [0.1, 0.3, 0.5, 0.7, 0.9], pdf["predicted_index"], side="right"
    )
    assert list(pdf["predicted_los"]) == ["FEDCBA"[grade] for grade in grades]


def test_predictions_are_finite_and_independent_of_holdout_speeds_and_row_order(
    spark, tiny_data, tmp_path
):
    write_fuzzed_copy(tiny_data, tmp_path / "first")
    readings = read_input_table(f"{tmp_path}/first", "traffic_batches").to_pylist()
    for row in readings:
        if row["snapshot_ts"] >= datetime.datetime(2025, 11, 1):
            row.update(free_flow_speed=1.0, jam_factor=9.0, incident_flag=1)
    for start in range(3):
        append_input_file(
            tmp_path / "second", "traffic_batches", readings[start::3][::-1]
        )
    append_input_file(
        tmp_path / "second",
        "weather_replies",
        read_input_table(f"{tmp_path}/first", "weather_replies"),
    )
    first, second = (
        congestion_forecast(spark, f"{tmp_path}/{name}").toArrow()
        for name in ("first", "second")
    )
    assert_same_table(
        first.select(range(5)),
        run_sql_statement(tmp_path / "first", "usual_congestion"),
    )
    assert len(first) and np.isfinite(first["predicted_index"]).all()
    assert sorted_rows(first.select(["row_id", "predicted_index"])) == sorted_rows(
        second.select(["row_id", "predicted_index"])
    )


def test_forecast_is_empty_without_training_data(spark, tiny_data):
    assert congestion_forecast(
        spark, tiny_data, first_date=datetime.date(2020, 1, 1)
    ).isEmpty()
