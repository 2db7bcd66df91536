"""Decode web service replies from the landing tables.

A reply is ``(reply_id, request columns, received_ts, status, body)``. Each ``ServiceSpec`` declares the body schema,
the conditions for a usable reply and the values to extract. Leaf fields are declared as VARIANT, so a type mismatch
invalidates only that field rather than the whole reply.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from streetflux.functions import json_values as json
from streetflux.functions import sql
from streetflux.functions.geodesy import is_valid_position
from streetflux.functions.weather import DAILY_FIELDS, WEATHER_KEY
from streetflux.operators.frames import (
    with_columns_no_pushdown,
    deduplicate_by_max,
    repartition_small_input,
)
from streetflux.sources.tables import read_table

POINT_KEY = ("snapshot_ts", "road_id", "point_idx")


@dataclass(frozen=True, eq=False)
class ServiceSpec:
    """Parsing rules for one service's replies. Expressions reference the body, cast to ``shape``, as ``doc``."""

    name: str
    request: tuple[str, ...]
    shape: str
    has_content: str
    values: Mapping[str, str]
    accepted: str = "status = 200"

    @property
    def table(self) -> str:
        """The name of this service's landing table."""
        return f"{self.name}_replies"


def _members(field_names, sql_type: str = "VARIANT") -> str:
    return ", ".join(f"{sql.quoted(name)}: {sql_type}" for name in field_names)


def _array_entry_exprs(
    array_field: str, element_alias: str, fields: Mapping[str, str]
) -> dict[str, str]:
    """Return SQL mapping each element of ``array_field`` to a struct of ``fields``, with ``entry`` as its index."""
    return {
        array_field: f"transform(doc.{array_field}, ({element_alias}, entry) -> {sql.struct(fields)})"
    }


FLOW = ServiceSpec(
    name="flow",
    request=POINT_KEY,
    shape="flowSegmentData: STRUCT<currentSpeed: VARIANT, freeFlowSpeed: VARIANT, jamFactor: VARIANT, frc: VARIANT>",
    has_content="""doc.flowSegmentData.currentSpeed IS NOT NULL
        OR size(try_variant_get(enclosed, '$[0].flowSegmentData', 'MAP<STRING, VARIANT>')) > 0""",
    values={
        "current_speed": json.number("doc.flowSegmentData.currentSpeed"),
        "free_flow_speed": json.number("doc.flowSegmentData.freeFlowSpeed"),
        "jam_factor": json.number("doc.flowSegmentData.jamFactor"),
        "frc": json.as_non_empty_string("doc.flowSegmentData.frc"),
    },
)

_STREET_NAME = json.as_non_empty_string("get(doc.addresses, 0).address.streetName")
GEOCODE = ServiceSpec(
    name="geocode",
    request=POINT_KEY,
    shape="addresses: ARRAY<STRUCT<address: STRUCT<streetName: VARIANT>>>",
    accepted="true",
    has_content=f"{_STREET_NAME} IS NOT NULL",
    values={"geocoded_name": _STREET_NAME},
)

ATTRIBUTE = ServiceSpec(
    name="attribute",
    request=POINT_KEY,
    shape="""route: STRUCT<properties: STRUCT<
        id: VARIANT, laneInfo: STRUCT<numberOfLanes: VARIANT>, speedLimits: STRUCT<value: VARIANT>>>""",
    has_content="doc.route.properties IS NOT NULL",
    values={
        "segment_id": json.as_non_empty_string("doc.route.properties.id"),
        "lane_count": json.number("doc.route.properties.laneInfo.numberOfLanes"),
        "speed_limit": json.number("doc.route.properties.speedLimits.value"),
    },
)

_WAY_VERTEX = sql.struct(
    {"lat": json.number("node.lat"), "lon": json.number("node.lon")}
)
_WAY_FIELDS = {
    "way_id": f"if({json.string('element.type')} = 'way', {json.as_integer('element.id', 'BIGINT')}, NULL)",
    "highway": json.string("element.tags.highway"),
    "maxspeed": json.string("element.tags.maxspeed"),
    "way_name": json.string("element.tags.name"),
    "vertices": f"""filter(transform(coalesce(element.geometry, array()), node -> {_WAY_VERTEX}),
                           vertex -> vertex.lat IS NOT NULL AND vertex.lon IS NOT NULL)""",
}
WAY = ServiceSpec(
    name="way",
    request=(),
    shape="""elements: ARRAY<STRUCT<type: VARIANT, id: VARIANT,
        tags: STRUCT<highway: VARIANT, maxspeed: VARIANT, name: VARIANT>,
        geometry: ARRAY<STRUCT<lat: VARIANT, lon: VARIANT>>>>""",
    has_content="doc.elements IS NOT NULL",
    values=_array_entry_exprs("elements", "element", _WAY_FIELDS),
)

# GeoJSON positions are [lon, lat]. A Point is treated as a line with a single vertex.
_POSITIONS = f"""CASE {json.string("incident.geometry.type")}
    WHEN 'Point' THEN array(try_cast(incident.geometry.coordinates AS ARRAY<VARIANT>))
    WHEN 'LineString' THEN try_cast(incident.geometry.coordinates AS ARRAY<ARRAY<VARIANT>>) END"""
_INCIDENT_VERTEX = sql.struct(
    {
        "vertex_idx": "place",
        "lat": json.number("get(pair, 1)"),
        "lon": json.number("get(pair, 0)"),
    }
)
_INCIDENT_FIELDS = {
    "incident_id": json.string("incident.properties.id"),
    "geometry_type": json.string("incident.geometry.type"),
    "icon_category": json.as_integer("incident.properties.iconCategory"),
    "magnitude_of_delay": json.as_integer("incident.properties.magnitudeOfDelay"),
    "start_time": json.string("incident.properties.startTime"),
    "end_time": json.string("incident.properties.endTime"),
    "from_name": json.string("incident.properties.`from`"),
    "to_name": json.string("incident.properties.`to`"),
    "length_m": json.number("incident.properties.length"),
    "delay_s": json.number("incident.properties.delay"),
    "time_validity": json.string("incident.properties.timeValidity"),
    "event_count": "coalesce(array_size(incident.properties.events), 0)",
    "vertices": f"""filter(transform(coalesce({_POSITIONS}, array()), (pair, place) -> {_INCIDENT_VERTEX}),
                           vertex -> {is_valid_position("vertex.lat", "vertex.lon")})""",
}
INCIDENT = ServiceSpec(
    name="incident",
    request=("snapshot_ts",),
    shape="""incidents: ARRAY<STRUCT<
        geometry: STRUCT<type: VARIANT, coordinates: VARIANT>,
        properties: STRUCT<id: VARIANT, iconCategory: VARIANT, magnitudeOfDelay: VARIANT,
            startTime: VARIANT, endTime: VARIANT, `from`: VARIANT, `to`: VARIANT, length: VARIANT,
            delay: VARIANT, timeValidity: VARIANT, events: ARRAY<VARIANT>>>>""",
    has_content="doc.incidents IS NOT NULL",
    values=_array_entry_exprs("incidents", "incident", _INCIDENT_FIELDS),
)

# The ingested tables also retain all tags and all geometry types, which no other job needs.
_TAGS = "try_variant_get(enclosed, concat('$[0].elements[', entry, '].tags'), 'MAP<STRING, STRING>')"
_GEOJSON = (
    "to_json(try_variant_get(enclosed, concat('$[0].incidents[', entry, '].geometry')))"
)
WAY_WITH_TAGS = replace(
    WAY,
    values=_array_entry_exprs("elements", "element", {**_WAY_FIELDS, "tags": _TAGS}),
)
INCIDENT_WITH_GEOJSON = replace(
    INCIDENT,
    values=_array_entry_exprs(
        "incidents", "incident", {**_INCIDENT_FIELDS, "geojson": _GEOJSON}
    ),
)


def _daily_weather_exprs() -> dict[str, str]:
    parsers = {"INT": json.truncated, "DOUBLE": json.number, "STRING": json.string}
    exprs = {}
    for field, sql_type in DAILY_FIELDS.items():
        exprs[field] = parsers[sql_type](f"get(doc.daily.{field}, 0)")
        exprs[f"{field}_unit"] = json.as_non_empty_string(f"doc.daily_units.{field}")
    return exprs


WEATHER = ServiceSpec(
    name="weather",
    request=WEATHER_KEY,
    shape=f"daily: STRUCT<{_members(DAILY_FIELDS, 'ARRAY<VARIANT>')}>, daily_units: STRUCT<{_members(DAILY_FIELDS)}>",
    accepted="status >= 200 AND status < 400",
    has_content=f"NOT {json.is_empty_object('body')}",
    values=_daily_weather_exprs(),
)

POINT_SERVICES = (FLOW, GEOCODE, ATTRIBUTE)
SERVICES = (*POINT_SERVICES, WAY, INCIDENT, WEATHER)

_IS_WELL_FORMED = json.is_complete_object("body", "enclosed")


def _parse_bodies(replies_df: DataFrame, condition: str) -> DataFrame:
    """Parse the body of each reply matching ``condition`` into an ``enclosed`` column."""
    # JSON allows duplicate keys, with the last value taking precedence. By default, Spark rejects the whole body.
    replies_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Don't repartition streams: a micro-batch can be any size, and raw bodies are the most expensive data to shuffle.
    input_df = (
        replies_df
        if replies_df.isStreaming
        else repartition_small_input(replies_df, "reply_id")
    )
    return with_columns_no_pushdown(
        input_df, enclosed=json.parse_with_sentinel(f"if({condition}, body, NULL)")
    )


def decode(replies_df: DataFrame, service: ServiceSpec) -> DataFrame:
    """Return each reply's request key, ``reply_id``, ``status``, values and ``rejection`` reason (NULL if usable)."""
    rejection_expr = f"""CASE WHEN ({service.accepted}) IS NOT TRUE THEN if(status IS NULL, 'no_answer', 'other_status')
                         WHEN NOT {_IS_WELL_FORMED} THEN 'malformed'
                         WHEN ({service.has_content}) IS NOT TRUE THEN 'no_content' END"""
    parsed_df = _parse_bodies(replies_df, service.accepted)
    typed_df = with_columns_no_pushdown(
        parsed_df, doc=f"try_variant_get(enclosed, '$[0]', 'STRUCT<{service.shape}>')"
    )
    column_exprs = {**service.values, "rejection": rejection_expr}
    return typed_df.selectExpr(
        *service.request, "reply_id", "status", *sql.aliased(column_exprs)
    )


def read_decoded(spark: SparkSession, data_dir: str, service: ServiceSpec) -> DataFrame:
    """Read and decode a service's landing table."""
    return decode(read_table(spark, data_dir, service.table), service)


def filter_usable_replies(decoded_df: DataFrame) -> DataFrame:
    """Return the usable replies, including duplicates and retries."""
    return decoded_df.filter("rejection IS NULL").drop("status", "rejection")


def rejected(decoded_df: DataFrame, service: ServiceSpec) -> DataFrame:
    """Return the rejected replies with their reasons. ``reply_id`` joins back to the body in the landing table."""
    return decoded_df.filter("rejection IS NOT NULL").selectExpr(
        f"{sql.text(service.name)} AS service", "reply_id", "status", "rejection"
    )


def get_latest_usable_replies(decoded_df: DataFrame, service: ServiceSpec) -> DataFrame:
    """Return the latest usable reply for each request as a whole row, ignoring any later failures."""
    return deduplicate_by_max(
        filter_usable_replies(decoded_df), service.request, ["reply_id"]
    )


def add_delivery_outcome(replies_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column based on HTTP status and JSON syntax, using the same rules for all services."""
    outcome_expr = f"""CASE WHEN status IS NULL THEN 'no_answer'
                       WHEN status <> 200 THEN 'other_status'
                       WHEN NOT {_IS_WELL_FORMED} THEN 'malformed'
                       WHEN {json.is_empty_object("body")} THEN 'empty'
                       ELSE 'ok' END"""
    return (
        _parse_bodies(replies_df, "status = 200")
        .selectExpr("*", f"{outcome_expr} AS outcome")
        .drop("enclosed")
    )
