"""Tests for report jobs on small synthetic inputs with hand-computed expected results."""

import datetime
import hashlib

import pyarrow as pa
import pytest

from streetflux.jobs import JOBS
from streetflux.sources.replies import SERVICES
from tests.support import assert_rows, append_input_file
from tests.test_history import make_reading
from tests.test_replies import RUN_TS, make_flow_body, make_reply

DAY = RUN_TS.date()
# This road is about 330 m long, so it has two sample points.
NODES = {
    "lat_snode": 10.8,
    "long_snode": 106.7,
    "lat_enode": 10.803,
    "long_enode": 106.7,
}


@pytest.fixture
def run(spark, tmp_path):
    """Create empty reply tables and return a helper that appends its keyword tables, then runs a job on all input so far."""
    for service in SERVICES:
        append_input_file(tmp_path, service.table, [])

    def run_job(job_name: str, **tables):
        for table_name, rows in tables.items():
            append_input_file(tmp_path, table_name, rows)
        return JOBS[job_name](spark, str(tmp_path))

    return run_job


def after(minutes: float) -> datetime.datetime:
    return RUN_TS + datetime.timedelta(minutes=minutes)


def make_timed_readings(rows: list[tuple], *extra_columns: str) -> list[dict]:
    """Build readings with a free-flow speed of 50 from (segment ID, minutes after RUN_TS, speed, *extra values) tuples."""
    return [
        make_reading(
            i,
            segment_id=segment_id,
            snapshot_ts=after(minutes),
            current_speed=speed,
            free_flow_speed=50.0,
        )
        | dict(zip(extra_columns, extra_values))
        for i, (segment_id, minutes, speed, *extra_values) in enumerate(rows)
    ]


def make_weather_reply(reply_id: int, lat: float, status: int = 200, **daily) -> dict:
    body = {"daily": {name: [value] for name, value in daily.items()}}
    return make_reply(
        reply_id,
        body,
        status,
        latitude_lookup=lat,
        longitude_lookup=0.0,
        weather_date=DAY,
    )


def make_attribute_reply(reply_id: int, point_idx: int, **properties) -> dict:
    return make_reply(
        reply_id, {"route": {"properties": properties}}, point_idx=point_idx
    )


def test_segment_id_collisions_count_readings_lost_in_same_minute(run):
    rows = [("s", 0, 1.0, 4), ("s", 0, 1.0, 5), ("s", 0, 1.0, 5), ("s", 0.5, 1.0, 6)]
    rows += [("s", 9, 1.0, 6), ("t", 0, 1.0, 1)]
    assert_rows(
        run(
            "segment_id_collisions",
            traffic_batches=make_timed_readings(rows, "road_id"),
        ),
        [("s", 3, 4, 1, 2, False)],
    )


def test_profiles_rankings_and_incident_impact(run):
    rows = [
        ("a", 0, 40.0, 0),
        ("a", 10, 10.0, 1),
        ("a", 60, 20.0, 0),
        ("b", 0, 20.0, 1),
        (None, 0, 0.0, 0),
    ]
    assert_rows(
        run(
            "congestion_time_profile",
            traffic_batches=make_timed_readings(rows, "incident_flag"),
        ),
        [
            ("a", 4, 8, 2, 25.0, 0.5, "E", 1),
            ("a", 4, 9, 1, 20.0, 0.4, "D", 0),
            ("b", 4, 8, 1, 20.0, 0.4, "D", 0),
        ],
    )
    assert_rows(
        run("most_congested_segments"),
        [(DAY, 1, "b", 1, 0.4), (DAY, 2, "a", 3, 1.4 / 3)],
    )
    assert_rows(
        run("incident_speed_impact"), [("a", 2, 1, 30.0, 10.0, 0.6, 0.2, 1 / 3)]
    )


def test_congestion_episode_ends_on_uncongested_reading_or_gap_over_30_minutes(run):
    just_past_max_gap = 60 + 1e-6 / 60
    speeds = {
        0: 10.0,
        30: 2.0,
        just_past_max_gap: 5.0,
        70: 50.0,
        80: 14.0,
        930: 0.0,
        950: 1.0,
        960: None,
        980: 15.0,
    }
    episodes_df = run(
        "congestion_episodes",
        traffic_batches=make_timed_readings([("a", *row) for row in speeds.items()]),
    )
    assert_rows(
        episodes_df.drop("segment_id"),
        [
            (after(0), after(30), 2, 0.04, None),
            (after(just_past_max_gap), after(just_past_max_gap), 1, 0.1, after(70)),
            (after(80), after(80), 1, 0.28, None),
            (after(930), after(950), 2, 0.0, after(980)),
        ],
    )


def test_traffic_weather_join_and_downstream_reports(run):
    rows = [
        ("a", 0, 50.0, 1.00004),
        ("b", 0, 10.0, 2.0),
        ("b", 5, 50.0, 2.0),
        ("c", 0, 10.0, 2.0),
        ("d", 0, 30.0, 3.0),
    ]
    joined_df = run(
        "traffic_weather_table",
        traffic_batches=[
            *({**row, "lon": 0.0} for row in make_timed_readings(rows, "lat")),
            make_reading(9, current_speed=1.0),
        ],
        weather_replies=[
            make_weather_reply(1, 1.0, weathercode=0, precipitation_sum=0),
            make_weather_reply(2, 2.0, weathercode=61.7, precipitation_sum=5),
        ],
    )
    assert_rows(
        joined_df.select("row_id", "los", "weathercode", "weather_fetch_failed"),
        [
            (0, "A", 0, None),
            (1, "E", 61, None),
            (2, "A", 61, None),
            (3, "E", 61, None),
            (4, "C", None, True),
        ],
    )
    assert_rows(
        run("congestion_by_weather").drop("weather_description"),
        [
            (0, "A", 1, 1, 1.0, 50.0, 0.0),
            (61, "A", 1, 1, 1 / 3, 50.0, 5.0),
            (61, "E", 2, 2, 2 / 3, 10.0, 5.0),
        ],
    )
    # Missing precipitation is imputed with the median (5). Deviations are (20, -20, 20, -20, 0) and (-4, 1, 1, 1, 1).
    pair_filter = (
        "traffic_measure = 'current_speed' AND weather_measure = 'precipitation_sum'"
    )
    correlation_df = run("traffic_weather_correlation").filter(pair_filter)
    assert_rows(
        correlation_df.select("r", "complete_rows"), [(-100 / (1_600 * 20) ** 0.5, 4)]
    )


def test_weather_code_is_truncated_toward_zero(run):
    codes = [61.0, -0.9, 2_147_483_647.5, 2_147_483_648, "61"]
    replies = [
        make_weather_reply(i, i, weathercode=code) for i, code in enumerate(codes)
    ]
    daily_df = run("daily_weather_ingest", weather_replies=replies)
    assert_rows(
        daily_df.select("reply_id", "weathercode"),
        enumerate([61, 0, 2_147_483_647, None, None]),
    )


def test_hotspot_sites_are_classified_as_core_border_or_noise(run):
    # 0.004 degrees is about 440 m. The first two sites have at least ten readings in their neighborhood; the third has only three.
    latitudes = [0.0] * 8 + [0.004] * 2 + [0.008, 0.1]
    rows = make_timed_readings(
        [("a", minute, 1.0, lat, 0.0) for minute, lat in enumerate(latitudes)],
        "lat",
        "lon",
    )
    assert_rows(
        run("congestion_hotspots", traffic_batches=rows).select(
            "site_id", "readings", "role", "hotspot_id"
        ),
        [
            (0, 8, "core", 0),
            (8, 2, "core", 0),
            (10, 1, "border", 0),
            (11, 1, "noise", None),
        ],
    )


def test_flow_retry_worklist_includes_failed_and_unrequested_points(run):
    replies = [
        make_reply(1, "", 500, point_idx=0),
        *[make_reply(2, "", 429, point_idx=0)] * 2,
    ]
    replies += [
        make_reply(3 + i, make_flow_body(currentSpeed=1), road_id=2, point_idx=i)
        for i in (0, 1)
    ]
    roads = [{"road_id": road_id, **NODES} for road_id in (1, 2, 3)]
    worklist_df = run("flow_retry_worklist", roads=roads, flow_replies=replies)
    assert_rows(
        worklist_df.select("road_id", "point_idx", "tries", "last_status"),
        [(1, 0, 2, 429), (1, 1, 0, None)],
    )


def test_failed_and_unrequested_weather_lookups_are_listed_and_queued(run):
    rows = [
        {"row_id": i, "lat": lat, "lon": "0", "time_stamp": "2511070819"}
        for i, lat in enumerate("1223")
    ]
    worklist_df = run(
        "weather_retry_worklist",
        traffic_rows=rows,
        weather_replies=[
            make_weather_reply(1, 1.0),
            make_weather_reply(2, 1.0, 500),
            make_weather_reply(3, 2.0, 503),
        ],
    )
    assert_rows(worklist_df, [(2.0, 0.0, DAY, 2, 1, 503), (3.0, 0.0, DAY, 1, 0, None)])
    assert_rows(run("stream_weather_requests"), [(2.0, 0.0, DAY), (3.0, 0.0, DAY)])


def test_latest_segment_state_uses_event_time_not_ingestion_order(run):
    rows = make_timed_readings(
        [("a", 10, 40.0, 1), ("a", 0, 5.0, 9), ("a", 20, None, 1), (None, 0, 1.0, 1)],
        "batch_seq",
    )
    state_df = run("stream_latest_segment_state", traffic_batches=rows)
    assert_rows(state_df, [("a", 0, after(10), 40.0, 0.8, "B", None)])


def test_alert_counts_distinct_snapshots_with_active_incident(run):
    def make_incident_reply(reply_id: int, minutes: int, validity: str) -> dict:
        geometry = {"type": "Point", "coordinates": [106.7, 10.801]}
        incident = {
            "geometry": geometry,
            "properties": {"id": "crash", "timeValidity": validity},
        }
        return make_reply(
            reply_id, {"incidents": [incident]}, snapshot_ts=after(minutes)
        )

    alerts_df = run(
        "stream_incident_alerts",
        roads=[
            {"road_id": 1, **NODES},
            {"road_id": 2, **NODES, "long_snode": 107.0, "long_enode": 107.0},
        ],
        incident_replies=map(
            make_incident_reply,
            range(4),
            [0, 10, 10, 20],
            ["future", "present", "present", "present"],
        ),
    )
    assert_rows(alerts_df, [("crash", 1, after(10), after(20), 2)])
