"""Test the history table: upserts, interrupted writes, exports and ingestion of new readings."""

import csv
import datetime
import math

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from streetflux.operators.history import to_history_schema
from streetflux.plans import history
from streetflux.plans.csv_history import history_csv_resume
from streetflux.sources import filesystem
from streetflux.sources.output import OutputDirectory
from streetflux.sources.replies import SERVICES
from streetflux.sources.tables import read_table
from tests.support import (
    assert_rows,
    assert_same_table,
    run_sql_statement,
    read_input_table,
    append_input_file,
    stop_at,
)
from tests.test_replies import RUN_TS, make_flow_body, make_reply


def make_reading(row_id: int, **overrides) -> dict:
    return {
        "row_id": row_id,
        "batch_seq": 1,
        "snapshot_ts": RUN_TS,
        "road_id": 1,
        **overrides,
    }


def test_merge_handles_incremental_out_of_order_and_replayed_batches(
    spark, tiny_data, tmp_path
):
    batches = read_input_table(tiny_data, "traffic_batches")
    for step, (low, high) in enumerate([(30, 99), (0, 15), (10, 30), (30, 99)]):
        append_input_file(
            tmp_path / str(step),
            "traffic_batches",
            batches.filter(pc.field("batch_seq").isin(range(low, high))),
        )
        merged_df = history.history_merge(
            spark, str(tmp_path / str(step)), str(tmp_path / "out")
        )
    assert_same_table(merged_df, run_sql_statement(tiny_data, "history_merge"))


def test_merge_keeps_one_whole_record_per_minute_and_never_deduplicates_on_null_ids(
    spark, tmp_path
):
    later_ts = RUN_TS + datetime.timedelta(seconds=59)
    rows = [
        make_reading(1, segment_id="", batch_seq=2),
        make_reading(
            2, segment_id="", road_id=9, snapshot_ts=later_ts, current_speed=5.0
        ),
        make_reading(3, segment_id="a", road_id=2),
        make_reading(4, segment_id="a", snapshot_ts=RUN_TS.replace(year=1925)),
        make_reading(5, segment_id="A"),
        *(make_reading(row_id) for row_id in (6, 6, 7)),
    ]
    append_input_file(tmp_path, "traffic_batches", rows)
    merged_df = history.history_merge(spark, str(tmp_path))
    assert_rows(
        merged_df.select("row_id", "current_speed"),
        [(row_id, None) for row_id in (1, 3, 5, 6, 7)],
    )
    assert_rows(
        history.history_merge_audit(spark, str(tmp_path)),
        [(1, 7, 1, 1, 5, 0, 5), (2, 1, 0, 0, 0, 1, 5)],
    )


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(spark, tmp_path):
    append_input_file(
        tmp_path / "first",
        "traffic_batches",
        [make_reading(1), make_reading(2, snapshot_ts=RUN_TS.replace(day=8))],
    )
    append_input_file(tmp_path / "second", "traffic_batches", [make_reading(3)])
    history.history_merge(spark, str(tmp_path / "first"), str(tmp_path / "out"))
    table = history.history_table(OutputDirectory(spark, str(tmp_path / "out")))
    unaffected_files = table.read([251108]).inputFiles()

    updates_df = to_history_schema(
        read_table(spark, str(tmp_path / "second"), "traffic_batches")
    )
    with pytest.raises(Exception, match="stopped in mid-write"):
        table.upsert(
            updates_df.drop("name").selectExpr(
                "*", "string(raise_error('stopped in mid-write')) AS name"
            )
        )
    assert_rows(table.read().select("row_id"), [(1,), (2,)])

    merged_df = history.history_merge(
        spark, str(tmp_path / "second"), str(tmp_path / "out")
    )
    assert_rows(merged_df.select("row_id"), [(1,), (2,), (3,)])
    assert table.read([251108]).inputFiles() == unaffected_files
    assert not any(
        folder in file
        for folder in table.superseded_folders()
        for file in merged_df.inputFiles()
    )


def test_empty_batch_writes_no_output(spark, tmp_path):
    append_input_file(tmp_path, "traffic_batches", [])
    for job in (history.history_merge, history.history_csv_export):
        assert job(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()
    assert not (tmp_path / "out").exists()


def test_csv_export_round_trips(spark, tmp_path):
    # Synthetic names chosen to exercise CSV quoting, escaping and encoding.
    names = [" a ", 'say "b"', "c,d", "e\nf", "g\r\nh", "i\rj", "k\r"]
    names += ['""', '"', "\\", '\\"', "#l", "NA", "e\u0301", "\ufeff", "\0"]
    speeds = [0.1 + 0.2, 5e-324, -math.inf, 1.7976931348623157e308] * 4
    rows = [
        make_reading(n, name=name, current_speed=speed)
        for n, (name, speed) in enumerate(zip(names, speeds))
    ]
    append_input_file(
        tmp_path,
        "traffic_batches",
        [*rows, make_reading(99, name="", current_speed=math.nan)],
    )
    exported_df = history.history_csv_export(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_rows(
        exported_df.select("name", "current_speed"), [*zip(names, speeds), (None, None)]
    )
    header = (
        next((tmp_path / "out" / "history_csv").glob("*.csv"))
        .read_text()
        .splitlines()[0]
    )
    assert header.startswith(
        "row_id,segmentId,name,name_vn,lat,lon,laneCount,frc,currentSpeed,"
    )


@pytest.fixture
def two_roads(tmp_path):
    for service in SERVICES:
        append_input_file(tmp_path, service.table, [])
    nodes = {
        "lat_snode": 10.8,
        "long_snode": 106.7,
        "lat_enode": 10.81,
        "long_enode": 106.7,
    }
    append_input_file(
        tmp_path,
        "roads",
        [
            {"road_id": 1, "street_name": "Đường A", **nodes},
            {"road_id": 2, **nodes},
            {"road_id": 3},
        ],
    )
    return tmp_path


def run_history_resume(spark, data_dir, history_csv):
    return history_csv_resume(
        spark, str(data_dir), str(data_dir / "out"), str(history_csv)
    )


def test_csv_resume_preserves_extra_columns_and_accepts_its_own_output(
    spark, two_roads
):
    lines = [
        "segmentId,timeStamp,LOS,dayOfWeek,Note",
        "s,2511070819,F,4,beaten",
        "t,2511070819,F,1,replaced",
    ]
    (two_roads / "old.csv").write_text("\n".join([*lines, "t,2511070819.0,E,7,NA"]))
    append_input_file(
        two_roads, "flow_replies", [make_reply(0, make_flow_body(currentSpeed=10))]
    )
    append_input_file(
        two_roads,
        "attribute_replies",
        [make_reply(0, {"route": {"properties": {"id": "s"}}})],
    )
    output_dir = two_roads / "out" / "continued_history_csv"
    for source, bad_cells in (
        (two_roads / "old.csv", [["t", "2511070819.0", "E", "7", "NA"]]),
        (output_dir, []),
    ):
        resumed_df = run_history_resume(spark, two_roads, source).select(
            "segment_id", "los", "day_of_week", "is_new"
        )
        assert_rows(resumed_df, [("s", "A", 4, True), ("t", "E", None, False)])
        rows = [
            row
            for path in output_dir.glob("*.csv")
            for row in csv.DictReader(path.open())
        ]
        assert sorted(
            (row["segmentId"], row["timeStamp"], row["Note"]) for row in rows
        ) == [
            ("s", "2511070819", ""),
            ("t", "2511070819", "NA"),
        ]
        assert (
            pq.read_table(two_roads / "out" / "bad_history_records")[
                "cells"
            ].to_pylist()
            == bad_cells
        )


@pytest.mark.parametrize(
    "function, path_part", [("publish_text", "_TARGET"), ("rename", "_publishing")]
)
def test_interrupted_in_place_resume_preserves_existing_records(
    spark, two_roads, monkeypatch, function, path_part
):
    (two_roads / "old.csv").write_text("segmentId,timeStamp\nold,2511010000")
    append_input_file(
        two_roads, "flow_replies", [make_reply(0, make_flow_body(currentSpeed=10))]
    )
    output_dir = two_roads / "out" / "continued_history_csv"
    run_history_resume(spark, two_roads, two_roads / "old.csv")
    with stop_at(monkeypatch, filesystem, function, path_part):
        run_history_resume(spark, two_roads, output_dir)
    if function == "publish_text":
        assert sum("old," in path.read_text() for path in output_dir.glob("*.csv")) == 1
    assert_rows(
        run_history_resume(spark, two_roads, output_dir).select("time_stamp"),
        [("2511010000",), ("2511070819",)],
    )


def test_csv_resume_bootstraps_from_export_or_missing_history(spark, two_roads):
    append_input_file(
        two_roads,
        "traffic_batches",
        [
            make_reading(1, segment_id="s", current_speed=0.1),
            make_reading(2),
            make_reading(3),
        ],
    )
    history.history_csv_export(spark, str(two_roads), str(two_roads / "export"))
    seeded_df = run_history_resume(
        spark, two_roads, two_roads / "export" / "history_csv"
    )
    expected = [("s", RUN_TS, 0.1), (None, RUN_TS, None), (None, RUN_TS, None)]
    assert_rows(
        seeded_df.select("segment_id", "snapshot_ts", "current_speed"), expected
    )
    assert not (two_roads / "out" / "continued_history_csv").exists()
    append_input_file(
        two_roads, "flow_replies", [make_reply(0, make_flow_body(currentSpeed=10))]
    )
    assert_rows(
        run_history_resume(spark, two_roads, two_roads / "nowhere").select(
            "road_id", "is_new"
        ),
        [(1, True)],
    )
