"""Test the command-line interface."""

import datetime

import pyarrow.parquet as pq

from streetflux.cli import build_parser, main
from streetflux.jobs import JOBS


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_main_runs_job_and_writes_result(spark, tiny_data, tmp_path):
    options = [
        "--data-dir",
        tiny_data,
        "--run-date",
        "2031-02-03",
        "--result-dir",
        f"{tmp_path}/keys",
    ]
    main(["distinct_weather_keys", *options])
    assert (
        datetime.date(2031, 2, 3)
        in pq.read_table(tmp_path / "keys")["weather_date"].to_pylist()
    )
