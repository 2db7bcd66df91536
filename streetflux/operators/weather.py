"""Daily weather for traffic rows, looked up by rounded position and date."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from streetflux.functions import cells, sql
from streetflux.functions.stamps import parse_day_first, parse_year_first
from streetflux.functions.weather import (
    DAILY_FIELDS,
    WEATHER_KEY,
    WEATHER_MEASURES,
    round_coordinate,
    weather_description,
)
from streetflux.operators.frames import aggregate, with_columns_no_pushdown, lookup_join

# The names under which sheets give a position, in order of preference. The end node is the last resort.
POSITION_ALIASES = {
    "lat": ("lat", "latitude", "lat_start", "latitude_start"),
    "lon": ("lon", "longitude", "lon_start", "longitude_start"),
}
END_POSITION = {"lat": "lat_end", "lon": "lon_end"}
POSITION_COLUMNS = (
    *POSITION_ALIASES["lat"],
    *POSITION_ALIASES["lon"],
    *END_POSITION.values(),
)


def _weather_columns() -> list[str]:
    """Each field followed by its unit; the UV index has none, and the code also has its description."""
    names = [
        name
        for field in DAILY_FIELDS
        for name in (field, f"{field}_unit")
        if name != "uv_index_max_unit"
    ]
    names.insert(names.index("weathercode_unit") + 1, "weather_description")
    return names


WEATHER_COLUMNS = tuple(_weather_columns())
ENRICHED_COLUMNS = (
    "name",
    "segment_id",
    "weather_date",
    *WEATHER_KEY[:2],
    *WEATHER_COLUMNS,
    "weather_fetch_failed",
)
# The weather that sheets note by hand. It stands in when the lookup fails.
NOTED_COLUMN = "precipitation_sum"

_WIDE_COLUMNS = """row_id segment_id snapshot_ts lat lon frc lane_count current_speed free_flow_speed jam_factor
    congestion_index cross_time speed_limit incident_flag los day_of_week""".split()
HAS_POSITION = f"({sql.finite_or_null('lat')} IS NOT NULL AND {sql.finite_or_null('lon')} IS NOT NULL)"


def with_position(rows: DataFrame) -> DataFrame:
    """Add ``located``, the position as ``found_lat`` and ``found_lon``, and its ``lat_source`` and ``lon_source``.

    Each coordinate takes its first alias that holds a number. If either has none, both come from the end node.
    """
    scanned = {
        f"_raw_{name}": cells.parse_decimal(name if name in rows.columns else "NULL")
        for name in POSITION_COLUMNS
    }
    numbers = {
        f"_{name}": sql.finite_or_null(f"_raw_{name}") for name in POSITION_COLUMNS
    }
    first = {
        axis: f"coalesce({', '.join(f'_{name}' for name in names)})"
        for axis, names in POSITION_ALIASES.items()
    }
    by_alias = " AND ".join(f"{value} IS NOT NULL" for value in first.values())
    at_end = " AND ".join(f"_{name} IS NOT NULL" for name in END_POSITION.values())
    found = {"located": f"({by_alias}) OR ({at_end})"}
    for axis, end in END_POSITION.items():
        alias = " ".join(
            f"WHEN _{name} IS NOT NULL THEN '{name}'" for name in POSITION_ALIASES[axis]
        )
        found[f"found_{axis}"] = (
            f"CASE WHEN {by_alias} THEN {first[axis]} WHEN {at_end} THEN _{end} END"
        )
        found[f"{axis}_source"] = (
            f"CASE WHEN {by_alias} THEN CASE {alias} END WHEN {at_end} THEN '{end}' END"
        )
    parsed = with_columns_no_pushdown(rows, **scanned).selectExpr(
        "*", *sql.aliased(numbers)
    )
    return parsed.selectExpr("*", *sql.aliased(found)).drop(*scanned, *numbers)


def with_parsed_time(rows: DataFrame) -> DataFrame:
    """Add ``parsed_ts``, read from the text in ``time_stamp``, and the ``stamp_order`` under which it was valid."""
    digits = with_columns_no_pushdown(
        rows, _digits=cells.parse_timestamp_digits("time_stamp")
    )
    first = with_columns_no_pushdown(digits, _year_first=parse_year_first("_digits"))
    parsed = with_columns_no_pushdown(
        first, parsed_ts=f"coalesce(_year_first, {parse_day_first('_digits')})"
    )
    order = "CASE WHEN _year_first IS NOT NULL THEN 'year_first' WHEN parsed_ts IS NOT NULL THEN 'day_first' END"
    return parsed.selectExpr("*", f"{order} AS stamp_order").drop(
        "_digits", "_year_first"
    )


def unlocated(rows: DataFrame) -> DataFrame:
    """The rows without a position, as they came."""
    return with_position(rows).filter("NOT located").select(*rows.columns)


def _with_key(rows: DataFrame, lat: str, lon: str, date: str) -> DataFrame:
    return with_columns_no_pushdown(
        rows,
        **dict(zip(WEATHER_KEY, (round_coordinate(lat), round_coordinate(lon), date))),
    )


def with_lookup_key(rows: DataFrame, run_date: datetime.date) -> DataFrame:
    """The rows that have a position, with their weather key. Those without a readable stamp take ``run_date``."""
    located = with_parsed_time(with_position(rows).filter("located"))
    return _with_key(
        located,
        "found_lat",
        "found_lon",
        f"coalesce(date(parsed_ts), DATE '{run_date}')",
    )


def get_required_lookups(rows: DataFrame, run_date: datetime.date) -> DataFrame:
    """Each weather key once, with the number of rows that need it and of those that had no date of their own."""
    keyed = with_lookup_key(rows, run_date)
    return aggregate(
        keyed,
        WEATHER_KEY,
        row_count="count(*)",
        undated_rows="count_if(parsed_ts IS NULL)",
    )


def _join_weather(keyed: DataFrame, weather: DataFrame) -> DataFrame:
    # Replies compress so well that size estimates miss the decoded weather many times over, so no broadcast.
    joined = lookup_join(keyed, weather.hint("merge"), WEATHER_KEY)
    return joined.selectExpr(
        "*", "if(reply_id IS NULL, true, NULL) AS weather_fetch_failed"
    )


def enrich(
    rows: DataFrame,
    weather: DataFrame,
    run_date: datetime.date,
    identity: Sequence[str],
) -> DataFrame:
    """The ``identity`` and ``ENRICHED_COLUMNS`` of every located row. A failed lookup is flagged, not dropped."""
    keyed = with_lookup_key(rows, run_date).selectExpr(
        *identity,
        "name",
        "segment_id",
        *WEATHER_KEY,
        f"{cells.parse_finite_number(NOTED_COLUMN)} AS noted",
    )
    columns = {name: name for name in ENRICHED_COLUMNS} | {
        "weather_description": weather_description("weathercode"),
        NOTED_COLUMN: f"if(weather_fetch_failed, noted, {NOTED_COLUMN})",
    }
    return _join_weather(keyed, weather).selectExpr(*identity, *sql.aliased(columns))


def find_non_empty_columns(
    frame: DataFrame, candidates: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Per group, its ``row_count`` and as ``kept`` the candidates that hold a value neither NULL nor blank."""
    types = dict(frame.dtypes)
    has_value = {
        name: (
            f"NOT {cells.is_blank(name)}"
            if types[name] == "string"
            else f"{name} IS NOT NULL"
        )
        for name in candidates
    }
    names = sql.array(
        f"if(bool_or({test}), {sql.text(name)}, NULL)"
        for name, test in has_value.items()
    )
    return aggregate(frame, keys, row_count="count(*)", kept=f"array_compact({names})")


def enrich_with_weather(graded: DataFrame, weather: DataFrame, *keep: str) -> DataFrame:
    """Graded readings that have a position, with further columns to ``keep`` and the day's weather beside them."""
    keyed = _with_key(
        graded.filter(HAS_POSITION).select(*_WIDE_COLUMNS, *keep),
        "lat",
        "lon",
        "date(snapshot_ts)",
    )
    measures = ["weathercode", *WEATHER_MEASURES]
    joined = _join_weather(keyed, weather.select(*WEATHER_KEY, "reply_id", *measures))
    return joined.select(*_WIDE_COLUMNS, *keep, *measures, "weather_fetch_failed")
