"""Fuzz a copy of the input tables while respecting their key constraints. All corruption is synthetic."""

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow as pa

from streetflux.sources.tables import SCHEMAS
from tests.support import read_input_table, append_input_file

NON_NULLABLE_COLUMNS = {
    "snapshot_ts",
    "received_ts",
    "road_id",
    "point_idx",
    "batch_seq",
    "kind",
    "file_name",
}
NON_NULLABLE_COLUMNS |= {"latitude_lookup", "longitude_lookup", "weather_date"}
EDGE_CASE_VALUES = {
    pa.float64(): [math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 1e5],
    pa.int32(): [0, -1, 2, 200, 399, 2**31 - 1],
    pa.int64(): [0, -1, 1, 2**63 - 1, -(2**63)],
    pa.string(): [
        "",
        " ",
        "NA",
        "null",
        "1e999",
        "-0",
        "0",
        'a,"b"\n',
        "\U0001f697",
        "Ａ",
        "2512312359.9",
    ],
    pa.timestamp("us"): [
        datetime.datetime(2025, 3, 9, 2, 30),
        datetime.datetime(1925, 10, 6),
        datetime.datetime.max,
    ],
    pa.date32(): [datetime.date(1969, 1, 1), datetime.date.max],
}
EDGE_CASE_JSON_VALUES = [
    None,
    True,
    0,
    -3,
    2.5,
    2**40,
    "",
    "7",
    "n/a",
    "way",
    [],
    {},
    [None],
    [[1, 2]],
    {"value": "x"},
]


def _corrupt_json(value, rng: random.Random):
    if rng.random() < 0.03:
        return rng.choice(EDGE_CASE_JSON_VALUES)
    if isinstance(value, dict):
        return {
            name: _corrupt_json(member, rng)
            for name, member in value.items()
            if rng.random() > 0.02
        }
    return (
        [_corrupt_json(entry, rng) for entry in value]
        if isinstance(value, list)
        else value
    )


def _corrupt_value(field: pa.Field, value, rng: random.Random):
    if (
        field.name == "body"
        and value
        and value.endswith(("}}", "]}"))
        and value.count("{") == value.count("}")
    ):
        value = json.dumps(
            _corrupt_json(json.loads(value), rng), indent=rng.choice([None, 1])
        )
    if field.name == "csv_text" or rng.random() > 0.03:
        return value
    return rng.choice(
        EDGE_CASE_VALUES.get(field.type, [])
        + [None] * (field.name not in NON_NULLABLE_COLUMNS)
    )


def write_fuzzed_copy(source_dir: str, target_dir: Path, seed: int = 0) -> None:
    """Write all input tables in random row order, with edge-case values, negative ids and duplicates where allowed."""
    rng = random.Random(seed)
    for name in (*SCHEMAS, "study_rows"):
        table = read_input_table(source_dir, name)
        id_field, *value_fields = table.schema
        rows = []
        for row in {row[id_field.name]: row for row in table.to_pylist()}.values():
            invert_id = name != "roads" and rng.random() < 0.1
            corrupted = {
                field.name: _corrupt_value(field, row[field.name], rng)
                for field in value_fields
            }
            rows.append(
                {
                    id_field.name: (
                        ~row[id_field.name] if invert_id else row[id_field.name]
                    ),
                    **corrupted,
                }
            )
        if name.endswith(("replies", "batches")):
            rows += rng.choices(rows, k=len(rows) // 5)
        append_input_file(
            target_dir,
            name,
            pa.Table.from_pylist(rng.sample(rows, len(rows)), table.schema),
        )
