"""Schemas and readers for the input tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streetflux.operators.frames import create_empty_df
from streetflux.sources import filesystem

_RESPONSE_FIELDS = "received_ts TIMESTAMP_NTZ, status INT, body STRING"
_POINT_REPLY_SCHEMA = f"reply_id BIGINT, snapshot_ts TIMESTAMP_NTZ, road_id BIGINT, point_idx INT, {_RESPONSE_FIELDS}"

SCHEMAS = {
    "roads": """road_id BIGINT, street_name STRING,
        lat_snode DOUBLE, long_snode DOUBLE, lat_enode DOUBLE, long_enode DOUBLE""",
    "flow_replies": _POINT_REPLY_SCHEMA,
    "geocode_replies": _POINT_REPLY_SCHEMA,
    "attribute_replies": _POINT_REPLY_SCHEMA,
    "way_replies": f"reply_id BIGINT, {_RESPONSE_FIELDS}",
    "incident_replies": f"reply_id BIGINT, snapshot_ts TIMESTAMP_NTZ, {_RESPONSE_FIELDS}",
    "weather_replies": f"""reply_id BIGINT,
        latitude_lookup DOUBLE, longitude_lookup DOUBLE, weather_date DATE, {_RESPONSE_FIELDS}""",
    "traffic_batches": """row_id BIGINT, batch_seq BIGINT, snapshot_ts TIMESTAMP_NTZ, road_id BIGINT,
        segment_id STRING, name STRING, name_vn STRING, lat DOUBLE, lon DOUBLE, frc STRING, lane_count DOUBLE,
        current_speed DOUBLE, free_flow_speed DOUBLE, jam_factor DOUBLE, speed_limit DOUBLE, incident_flag INT""",
    "traffic_rows": """row_id BIGINT, name STRING, segment_id STRING, time_stamp STRING,
        lat STRING, lon STRING, latitude STRING, longitude STRING, lat_start STRING, lon_start STRING,
        latitude_start STRING, longitude_start STRING, lat_end STRING, lon_end STRING,
        current_speed STRING, free_flow_speed STRING, precipitation_sum STRING""",
    "csv_files": "file_id BIGINT, kind STRING, file_name STRING, csv_text STRING",
}
FILE_SCHEMA = "path STRING, size BIGINT, changed BIGINT"
# By default, the streaming file source ignores files more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_with_table_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the schema of the table ``name``; columns are matched by name and missing ones are NULL.

    The wide analysis table has no declared schema, because its features are whichever numeric columns it contains.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(filesystem.require_path(spark, path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return read_with_table_schema(spark, table_path(data_dir, name), name)


def read_paths(
    spark: SparkSession, schema: StructType, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read Parquet files or directories without glob expansion. Return an empty DataFrame if ``paths`` is empty."""
    reader = spark.read.schema(schema).options(**options)
    return (
        reader.parquet(*map(filesystem.literally, paths))
        if paths
        else create_empty_df(spark, schema)
    )


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return current metadata (``FILE_SCHEMA``) for the data files at ``paths`` without reading their contents."""
    files_df = spark.read.load(
        list(map(filesystem.literally, paths)),
        format="binaryFile",
        recursiveFileLookup=True,
    )
    return files_df.selectExpr(
        "path", "length AS size", "unix_millis(modificationTime) AS changed"
    )


def fingerprint_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """Return a fingerprint that changes when any file in the named tables is added, removed or rewritten."""
    paths = [
        path
        for name in names
        if filesystem.exists(spark, path := table_path(data_dir, name))
    ]
    return (
        list_files(spark, paths)
        .selectExpr("concat_ws('-', count(*), bit_xor(xxhash64(*)))")
        .first()[0]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, picking up files as they arrive."""
    filesystem.require_path(spark, table_path(data_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
