"""Tests for parsing service replies. All response bodies, including the malformed ones, are synthetic."""

import datetime
import json

import pyarrow.parquet as pq

from streetflux.plans import ingest, network
from streetflux.sources.replies import SERVICES
from tests.support import assert_rows, append_input_file

RUN_TS = datetime.datetime(2025, 11, 7, 8, 19)


def make_reply(reply_id: int, body, status: int | None = 200, **request) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "snapshot_ts": RUN_TS,
        "road_id": 1,
        "point_idx": reply_id,
        "received_ts": RUN_TS,
    }
    return {**defaults, **request, "reply_id": reply_id, "status": status, "body": text}


def make_flow_body(**fields) -> dict:
    return {"flowSegmentData": fields}


def test_flow_ingest_rejects_failed_malformed_and_empty_replies(spark, tmp_path):
    valid_body = json.dumps(make_flow_body(currentSpeed=1))
    invalid_by_reason = {
        "no_answer": [(None, None)],
        "other_status": [(valid_body, 203)],
        "malformed": [
            (body, 200)
            for body in (
                None,
                "",
                valid_body[:-1],
                valid_body + "}",
                f"{valid_body},{valid_body}",
                valid_body + "]",
                f"[{valid_body}]",
                "<html>",
            )
        ]
        + [
            (valid_body.replace('"', "'"), 200),
            (valid_body.replace("1", "NaN"), 200),
            (valid_body + ',"end of body"] junk', 200),
        ],
        "no_content": [
            (body, 200)
            for body in (
                {},
                make_flow_body(),
                {"flowSegmentData": [1]},
                {"FlowSegmentData": {"a": 1}},
            )
        ],
    }
    cases = list(
        enumerate(
            (reason, *case)
            for reason, examples in invalid_by_reason.items()
            for case in examples
        )
    )
    append_input_file(
        tmp_path,
        "flow_replies",
        [make_reply(reply_id, body, status) for reply_id, (_, body, status) in cases],
    )
    assert ingest.flow_ingest(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()
    rejects = pq.read_table(tmp_path / "out" / "flow_rejects")
    assert_rows(
        rejects,
        [("flow", reply_id, status, reason) for reply_id, (reason, _, status) in cases],
    )


def test_mistyped_fields_are_null_and_latest_valid_reply_is_kept(spark, tmp_path):
    replies = [
        make_reply(
            1,
            make_flow_body(currentSpeed="25", freeFlowSpeed=True, jamFactor=[1], frc=4),
        ),
        make_reply(2, make_flow_body(other=None)),
        make_reply(
            3,
            ' {"flow\\u0053egmentData" : {"frc": "x", "frc": "FRC1", "currentSpeed": 0, "jamFactor": 25e-1}}\n',
        ),
        make_reply(4, make_flow_body(currentSpeed=10, freeFlowSpeed=40), point_idx=9),
        make_reply(5, make_flow_body(currentSpeed=20, frc=""), point_idx=9),
        make_reply(5, make_flow_body(currentSpeed=20, frc=""), point_idx=9),
        make_reply(6, None, None, point_idx=9),
    ]
    append_input_file(tmp_path, "flow_replies", replies)
    assert_rows(
        ingest.flow_ingest(spark, str(tmp_path)).drop(
            "snapshot_ts", "road_id", "point_idx"
        ),
        [
            (1, None, None, None, None),
            (2, None, None, None, None),
            (3, 0.0, None, 2.5, "FRC1"),
            (5, 20.0, None, None, None),
        ],
    )


def test_street_name_comes_from_first_address_regardless_of_status(spark, tmp_path):
    def make_geocode_body(*names) -> dict:
        return {"addresses": [{"address": {"streetName": name}} for name in names]}

    replies = [
        make_reply(1, make_geocode_body(" "), 500),
        make_reply(2, make_geocode_body("", "b")),
        make_reply(3, make_geocode_body(5)),
        make_reply(4, make_geocode_body()),
    ]
    append_input_file(
        tmp_path,
        "geocode_replies",
        [*replies, make_reply(5, make_geocode_body("Đường A", "b"), None)],
    )
    assert_rows(
        ingest.geocode_ingest(spark, str(tmp_path)).select("reply_id", "geocoded_name"),
        [(1, " "), (5, "Đường A")],
    )


def test_road_attributes_are_parsed_independently(spark, tmp_path):
    properties = [
        {},
        {"id": 7, "laneInfo": "two", "speedLimits": {"value": 0, "unit": "mph"}},
        [],
        None,
    ]
    append_input_file(
        tmp_path,
        "attribute_replies",
        [make_reply(n, {"route": {"properties": p}}) for n, p in enumerate(properties)],
    )
    attributes_df = ingest.road_attribute_ingest(spark, str(tmp_path))
    assert_rows(
        attributes_df.drop("snapshot_ts", "road_id", "point_idx"),
        [(0, None, None, None), (1, None, None, 0.0)],
    )


def test_way_ingest_uses_only_latest_version_of_each_way(spark, tmp_path):
    def make_way(way_id, geometry=None, element_type="way", **tags) -> dict:
        return {
            "type": element_type,
            "id": way_id,
            "tags": {"highway": "", **tags},
            "geometry": geometry,
        }

    nodes = [
        {"lat": 1, "lon": 2.5},
        None,
        {"lat": "3", "lon": 4},
        {"lat": -1, "lon": 3},
    ]
    older = [
        make_way(1, maxspeed="30"),
        make_way(2, maxspeed="30"),
        make_way("3", maxspeed="30"),
        make_way(4, maxspeed=30),
        17,
    ]
    newer = [
        make_way(1),
        make_way(2, element_type="node"),
        make_way(2**62 + 1, maxspeed="10"),
        make_way(2**62 + 1, nodes, maxspeed="20"),
    ]
    append_input_file(
        tmp_path,
        "way_replies",
        [make_reply(1, {"elements": older}), make_reply(2, {"elements": newer})],
    )
    assert_rows(
        ingest.way_ingest(spark, str(tmp_path), str(tmp_path / "out")).drop(
            "highway", "way_name"
        ),
        [
            (2, 1, "30", 0, None, None, None, None),
            (2**62 + 1, 2, "20", 2, -1.0, 1.0, 2.5, 3.0),
        ],
    )
    written_way = max(
        pq.read_table(tmp_path / "out" / "ways").to_pylist(),
        key=lambda row: row["way_id"],
    )
    assert dict(written_way["tags"]) == {"highway": "", "maxspeed": "20"}
    assert written_way["vertices"] == [nodes[0], nodes[3]]


def test_invalid_coordinates_are_skipped_without_reindexing(spark, tmp_path):
    line = [
        [106.7, 10.8, 3],
        [10.8, 106.7],
        ["106.7", 10.8],
        [106.7],
        None,
        [106.3, 11.2],
    ]
    entries = [
        {
            "geometry": {"type": "LineString", "coordinates": line},
            "properties": {"timeValidity": "present"},
        },
        "nonsense",
        {
            "geometry": {"type": "Point", "coordinates": [1, 2]},
            "properties": {"iconCategory": 1.5, "events": [1, None]},
        },
        {
            "geometry": {"type": "MultiPoint", "coordinates": [[1, 2]]},
            "properties": {"iconCategory": 3, "events": {}},
        },
    ]
    append_input_file(
        tmp_path, "incident_replies", [make_reply(1, {"incidents": entries})] * 2
    )
    incidents_df = ingest.incident_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    written_table = pq.read_table(tmp_path / "out" / "incidents").sort_by(
        "incident_idx"
    )
    assert json.loads(written_table["geojson"][3].as_py()) == entries[3]["geometry"]
    assert_rows(
        incidents_df.select("incident_idx", "icon_category", "event_count"),
        [(0, None, 0), (1, None, 0), (2, None, 2), (3, 3, 0)],
    )
    assert_rows(
        network.incident_vertices(spark, str(tmp_path)).select(
            "incident_idx", "vertex_idx", "lat", "lon"
        ),
        [(0, 0, 10.8, 106.7), (0, 5, 11.2, 106.3), (2, 0, 2.0, 1.0)],
    )
    in_scope_df = network.incident_scope_filter(spark, str(tmp_path))
    assert_rows(
        in_scope_df.select("incident_idx", "vertex_count", "vertices_inside"),
        [(0, 2, 2)],
    )


def test_weather_ingest_takes_first_element_of_array_fields_only(spark, tmp_path):
    daily = {
        "weathercode": [61, 3],
        "uv_index_max": 7.5,
        "precipitation_sum": [],
        "sunrise": [5],
        "time": ["2025-11-07"],
    }
    cases = [
        ({"daily": daily, "daily_units": {"sunrise": "iso8601", "time": ""}}, 304),
        ({"error": 1}, 200),
        ({}, 200),
    ]
    lookup_key = {"longitude_lookup": 106.7, "weather_date": RUN_TS.date()}
    append_input_file(
        tmp_path,
        "weather_replies",
        [
            make_reply(n, *case, latitude_lookup=n, **lookup_key)
            for n, case in enumerate(cases)
        ],
    )
    assert_rows(
        ingest.daily_weather_ingest(spark, str(tmp_path)).select(
            *daily, "sunrise_unit", "time_unit"
        ),
        [(61, None, None, None, "2025-11-07", "iso8601", None), (None,) * 7],
    )


def test_health_report_counts_deliveries_and_replies(spark, tmp_path):
    for service in SERVICES:
        append_input_file(tmp_path, service.table, [])
    replies = [
        make_reply(1, "{ }"),
        make_reply(2, "[]"),
        make_reply(3, {"a": 1}),
        make_reply(3, {"a": 1}),
        make_reply(4, "{}", 429),
        make_reply(5, "", None),
    ]
    append_input_file(tmp_path, "way_replies", replies)
    assert_rows(
        ingest.reply_health_report(spark, str(tmp_path)).drop(
            "service", "received_date"
        ),
        [
            ("empty", 1, 1),
            ("malformed", 1, 1),
            ("ok", 2, 1),
            ("other_status", 1, 1),
            ("no_answer", 1, 1),
        ],
    )
