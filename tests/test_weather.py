"""Tests for weather lookups on manually edited rows and for sketch-based estimates of the lookup count."""

import csv
import datetime
import json

import numpy as np
import pyarrow.parquet as pq

from streetflux.plans import weather
from tests.support import assert_rows, run_sql_statement, append_input_file

DAY = datetime.date(2025, 11, 7)


def test_coordinates_resolve_from_aliases_with_end_node_fallback(spark, tmp_path):
    rows = [
        {"lat": " ", "latitude": "10.8", "longitude_start": "0"},
        {"lat": "10.8", "lat_end": "10.9", "lon_end": "106.9"},
        {"lat": "10.8", "lon_end": "106.9"},
    ]
    append_input_file(
        tmp_path, "traffic_rows", [{"row_id": i, **row} for i, row in enumerate(rows)]
    )
    assert_rows(
        weather.resolve_coordinates(spark, str(tmp_path), str(tmp_path / "out")),
        [
            (0, True, 10.8, 0.0, "latitude", "longitude_start"),
            (1, True, 10.9, 106.9, "lat_end", "lon_end"),
            (2, False, None, None, None, None),
        ],
    )
    assert pq.read_table(tmp_path / "out" / "unlocated_rows")[
        "lon_end"
    ].to_pylist() == ["106.9"]


def test_precipitation_is_overwritten_only_when_lookup_succeeds(spark, tmp_path):
    row = {
        "name": "\t",
        "segment_id": "NA",
        "lat": "-0.00001",
        "lon": "106.70004",
        "precipitation_sum": "0",
    }
    append_input_file(
        tmp_path,
        "traffic_rows",
        [{**row, "row_id": 1, "time_stamp": "2511070819"}, {**row, "row_id": 2}],
    )
    key = {"latitude_lookup": -0.0, "longitude_lookup": 106.7, "weather_date": DAY}
    append_input_file(
        tmp_path,
        "weather_replies",
        [{"reply_id": 1, **key, "status": 200, "body": json.dumps({"daily": {}})}],
    )

    enriched_df = weather.weather_enrichment(
        spark, str(tmp_path), str(tmp_path / "out"), datetime.date(2030, 1, 2)
    )
    assert_rows(
        enriched_df.select(
            "row_id", "weather_date", "precipitation_sum", "weather_fetch_failed"
        ),
        [(1, DAY, None, None), (2, datetime.date(2030, 1, 2), 0.0, True)],
    )
    headers = {
        ",".join(next(csv.reader(path.open())))
        for path in (tmp_path / "out" / "enriched_csv").glob("*.csv")
    }
    assert headers == {
        "segmentId,weather_date,latitude_lookup,longitude_lookup,precipitation_sum,weather_fetch_failed"
    }


def test_skips_export_when_no_row_has_coordinates(spark, tmp_path):
    append_input_file(tmp_path, "traffic_rows", [{"row_id": 1}])
    append_input_file(
        tmp_path,
        "csv_files",
        [{"file_id": 1, "kind": "traffic", "csv_text": "name\nx"}],
    )
    append_input_file(tmp_path, "weather_replies", [])
    for job in (weather.weather_enrichment, weather.weather_file_enrichment):
        assert job(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "unlocated_rows",
        "unlocated_records",
    }


def test_lookup_estimates_are_accurate_with_skewed_keys(spark, tmp_path):
    location_ids = np.r_[np.arange(30_000), np.zeros(15_000, int), np.arange(3)]
    rows = [
        {
            "row_id": i,
            "lat": f"{location_id / 1e4}",
            "lon": "106",
            "time_stamp": "2511070819" if i < 45_000 else None,
        }
        for i, location_id in enumerate(location_ids)
    ]
    append_input_file(tmp_path, "traffic_rows", rows)
    large_day, small_day = (
        weather.approx_weather_key_count(spark, str(tmp_path))
        .orderBy("weather_date")
        .collect()
    )
    assert (large_day.row_count, small_day.row_count, small_day.lookups_estimate) == (
        45_000,
        3,
        3,
    )
    assert abs(large_day.lookups_estimate - 30_000) <= 1_500


def test_lookup_estimates_are_accurate_on_sample_data(spark, small_data):
    row_counts_by_date = (
        run_sql_statement(small_data, "distinct_weather_keys")
        .to_pandas()
        .groupby("weather_date")["row_count"]
    )
    estimates = weather.approx_weather_key_count(spark, small_data).collect()
    assert {
        row.weather_date: row.row_count for row in estimates
    } == row_counts_by_date.sum().to_dict()
    key_counts = row_counts_by_date.size()
    assert all(
        abs(row.lookups_estimate - key_counts[row.weather_date])
        <= max(2, key_counts[row.weather_date] / 20)
        for row in estimates
    )
