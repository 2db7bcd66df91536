"""Test edge cases of row-level SQL expressions. The malformed values are synthetic."""

import datetime
import math

import numpy as np
import pytest
from pytest import approx

from streetflux.functions import cells, grading, sql, stamps
from streetflux.functions.weather import round_coordinate, weather_description
from tests.support import evaluate_expression


def assert_expression_results(
    spark, expression: str, cases: dict, sql_type: str = "STRING"
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, sql_type)))
        == cases
    )


def test_number_parsing_accepts_only_finite_ascii_decimals(spark):
    valid_cases = {
        "+1.5": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
        "\t-0.25\u00a0\n": -0.25,
        "0": 0.0,
        "1E-400": 0.0,
    }
    invalid_inputs = [None, "", " ", "NA", "nan", "inf", "Infinity", "1e999"]
    invalid_inputs += ["10,5", "1d", "0x1p3", "1_0", ".", "1e", "\u0663", "1 2"]
    assert_expression_results(
        spark,
        cells.parse_finite_number("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_timestamps_parse_year_first_with_day_first_fallback(spark):
    dt = datetime.datetime
    valid_cases = {
        "2511070819": dt(2025, 11, 7, 8, 19),
        " 2511070819.0\t": dt(2025, 11, 7, 8, 19),
        "0711250819": dt(2007, 11, 25, 8, 19),
        "0711990819": dt(1999, 11, 7, 8, 19),
        "501010000": dt(2005, 1, 1),
        "6812312359": dt(2068, 12, 31, 23, 59),
        "6901010000": dt(1969, 1, 1),
        "2502290000": dt(2029, 2, 25),
        "2503090230": dt(2025, 3, 9, 2, 30),
    }
    invalid_inputs = [
        None,
        "",
        "nan",
        "2513010000",
        "25110708190",
        "2511072400",
        "2511070860",
        "2511070819 .0",
        "-511070819",
    ]
    assert_expression_results(
        spark,
        stamps.parse_local_time(cells.parse_timestamp_digits("x")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_format_timestamp_preserves_hour_in_dst_gap(spark):
    cases = {"2025-03-09 02:30:59": "2503090230", "2005-01-02 03:04:00": "0501020304"}
    assert_expression_results(
        spark, stamps.format_timestamp("to_timestamp_ntz(x)"), cases
    )


def test_iso_parsing_requires_valid_values_in_exact_format(spark):
    dates = dict.fromkeys(
        ["2025-02-29", "2025-9-01", " 2025-09-01", "2025-09-01T00:00:00"]
    )
    assert_expression_results(
        spark,
        cells.parse_iso_date("x"),
        dates | {"2024-02-29": datetime.date(2024, 2, 29)},
    )
    times = dict.fromkeys(
        [
            "2025-09-01 05:43:00",
            "2025-09-01T05:43",
            "2025-09-01T24:00:00",
            "2025-09-31T05:43:00",
        ]
    )
    assert_expression_results(
        spark,
        cells.parse_iso_local_time("x"),
        times | {"2025-09-01T05:43:07": datetime.datetime(2025, 9, 1, 5, 43, 7)},
    )


def test_coordinate_rounding_uses_exact_binary_value(spark):
    apparent_ties = [
        float(f"{sign}{degrees}.{step:04d}5")
        for sign in "+-"
        for degrees in (0, 106)
        for step in range(2_500)
    ]
    edge_cases = [
        0.03125,
        0.09375,
        -1e-9,
        4.6e11 + 0.00007,
        9.1e11 + 0.0003,
        1e300,
        -1.7e308,
    ]
    values = (
        apparent_ties
        + edge_cases
        + np.random.default_rng(0).uniform(-180, 180, 2_000).tolist()
    )
    rounded = evaluate_expression(spark, round_coordinate("x"), values, "DOUBLE")
    assert rounded == [round(value, 4) for value in values]
    assert all(math.copysign(1, value) > 0 for value in rounded if value == 0)


def test_level_of_service_lower_bounds_are_inclusive(spark):
    cases = {
        1.2: "A",
        0.9: "A",
        0.8999: "B",
        0.7: "B",
        0.5: "C",
        0.3: "D",
        0.1: "E",
        0.09: "F",
        -1.0: "F",
    }
    assert_expression_results(spark, grading.level_of_service("x"), cases, "DOUBLE")


def test_traffic_metrics_handle_zero_speeds(spark):
    assert_expression_results(
        spark,
        grading.congestion_index("20D", "x"),
        {0.0: 1.0, 50.0: 0.4, 10.0: 2.0},
        "DOUBLE",
    )
    assert_expression_results(
        spark, grading.crossing_time_seconds("x"), {0.0: None, 20.0: 90.0}, "DOUBLE"
    )
    assert_expression_results(
        spark,
        grading.traffic_volume("x", "40D", "2D"),
        {20.0: 64, 0.0: 0, -1.0: 0},
        "DOUBLE",
    )


def test_traffic_volume_rounds_half_to_even_and_is_null_on_int64_overflow(spark):
    cases = {3.125: 2, 4.375: 4, 2.0**63 / 0.8: None, 1e300: None, -1e300: None}
    assert_expression_results(
        spark, grading.traffic_volume("1D", "1D", "x"), cases, "DOUBLE"
    )


def test_weather_codes_map_to_descriptions(spark):
    assert_expression_results(
        spark,
        weather_description("x"),
        {61: "Mưa nhẹ", 4: "Không có dữ liệu", None: None},
        "INT",
    )


def test_sql_literals_round_trip(spark):
    values = ["it's a \\ back`tick", 0.1 + 0.2, -1e-320, math.inf, 7, [1.5, 2.5]]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values
