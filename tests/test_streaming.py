"""Streaming results match batch results despite reordered, split or duplicated input and restarts."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from streetflux.cli import main
from streetflux.jobs import JOBS
from streetflux.sources.ledger import Ledger
from streetflux.streaming.collection import stream_level_of_service
from tests.support import (
    assert_rows,
    get_executed_plan,
    read_input_table,
    append_input_file,
)
from tests.test_replies import RUN_TS, make_flow_body, make_reply

# Job name -> (streaming input tables, static input tables).
INPUTS = {
    "stream_history_merge": (["traffic_batches"], []),
    "stream_latest_segment_state": (["traffic_batches"], []),
    "stream_level_of_service": (["flow_replies"], []),
    "stream_segment_snapshot": (
        ["flow_replies", "geocode_replies", "attribute_replies", "incident_replies"],
        ["roads", "way_replies"],
    ),
    "stream_incident_alerts": (["incident_replies"], ["roads"]),
    "stream_weather_enrichment": (["traffic_rows"], ["weather_replies"]),
    "stream_weather_requests": (["traffic_rows"], ["weather_replies"]),
    "stream_traffic_csv_load": (["csv_files"], []),
}


def remove_last_commit(output_dir) -> None:
    """Simulate a stream failing after writing a micro-batch but before committing it to the checkpoint."""
    for commits_dir in output_dir.glob("*_progress/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", INPUTS)
def test_empty_micro_batch_produces_empty_table(spark, tmp_path, job):
    for name in sum(INPUTS[job], []):
        append_input_file(tmp_path, name, [])
    assert JOBS[job](spark, str(tmp_path), str(tmp_path / "out")).isEmpty()
    assert not list((tmp_path / "out").glob("*/versions"))


def test_stream_ingests_file_with_much_older_modification_time(spark, tmp_path):
    for row_id in (1, 2):
        existing_files = set(tmp_path.glob("*.parquet/*"))
        append_input_file(
            tmp_path,
            "traffic_batches",
            [{"row_id": row_id, "batch_seq": 1, "snapshot_ts": RUN_TS, "road_id": 1}],
        )
        for file in set(tmp_path.glob("*.parquet/*")) - existing_files:
            os.utime(file, (10**9 / row_id,) * 2)
        merged_df = JOBS["stream_history_merge"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert merged_df.count() == 2


def test_ledger_reads_only_partitions_and_buckets_of_incoming_rows(spark, tmp_path):
    df = spark.range(20_000)
    ledger = Ledger(spark, str(tmp_path / "ledger"), ["id"], partitioning="int(id % 2)")
    ledger.append(df)
    pruned_df = ledger.read(df.schema, ledger.reach_of(df.filter("id IN (10, 20)")))
    assert {10, 20} <= {
        row.id for row in pruned_df.collect()
    } and pruned_df.count() < 30
    assert "In(_bucket" in get_executed_plan(pruned_df) and all(
        "part=0" in file for file in pruned_df.inputFiles()
    )


def test_rows_without_coordinates_are_reported_once(spark, tmp_path):
    append_input_file(tmp_path, "weather_replies", [])
    for row_id in (1, 2):
        append_input_file(
            tmp_path,
            "traffic_rows",
            [{"row_id": row_id}, {"row_id": -row_id, "lat": "1", "lon": "2"}],
        )
        enriched_df = JOBS["stream_weather_enrichment"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_rows(
        enriched_df.select("row_id", "weather_fetch_failed"), [(-1, True), (-2, True)]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "skipped_rows")).select("row_id"),
        [(1,), (2,)],
    )


def test_retry_without_speed_retracts_level_of_service(spark, tmp_path):
    def ingest_and_get_los(*replies):
        append_input_file(tmp_path, "flow_replies", replies)
        return stream_level_of_service(
            spark, str(tmp_path), str(tmp_path / "out")
        ).select("los")

    assert_rows(
        ingest_and_get_los(
            make_reply(2, make_flow_body(currentSpeed=5, freeFlowSpeed=10), point_idx=0)
        ),
        [("C",)],
    )
    assert_rows(
        ingest_and_get_los(
            make_reply(1, make_flow_body(currentSpeed=9), point_idx=0),
            make_reply(4, "{", point_idx=0),
        ),
        [("C",)],
    )
    assert_rows(
        ingest_and_get_los(make_reply(3, make_flow_body(frc="FRC1"), point_idx=0)), []
    )
