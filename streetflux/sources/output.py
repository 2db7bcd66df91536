"""Write, stage and publish job outputs."""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streetflux.operators.frames import create_empty_df
from streetflux.session import fresh_folder
from streetflux.sources import filesystem

log = logging.getLogger(__name__)

# RFC 4180 quoting, preserving surrounding whitespace and embedded newlines.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable (one task per file), and spreadsheet row limits are only slightly higher.
RECORDS_PER_CSV_FILE = 1_000_000
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Spark's CSV part file names, as a glob and as a regex that also matches _SUCCESS markers and checksum files.
_PART_FILE_GLOB = "part-*-????????-????-????-????-????????????[-.]c*.csv"
_SPARK_OUTPUT_FILE_PATTERN = re.compile(
    r"\.?(part-\d+-[-0-9a-f]{36}[-.]c\d+\.csv|_SUCCESS)(\.crc)?"
)
# Name of a staged partition directory that replaces the entire previous output directory.
_FOLDER_PARTITION_PREFIX = "_folder="
# A job's writes run concurrently, and each one commits any fully staged outputs.
_SWAP_LOCK = RLock()


def _write_csv(
    df: DataFrame, path: str, partition_columns: Sequence[str], byte_order_mark: bool
) -> None:
    if byte_order_mark:
        # Every file starts with the header, so prepend the BOM to the first column name.
        df = df.toDF(BYTE_ORDER_MARK + df.columns[0], *df.columns[1:])
    writer = df.write.option("maxRecordsPerFile", RECORDS_PER_CSV_FILE).partitionBy(
        *partition_columns
    )
    writer.csv(path, emptyValue="", **_CSV_WRITE_OPTIONS)


class OutputDirectory:
    """A job's output directory. Only the named outputs are replaced, and nothing is deleted.

    A replacement is staged under ``_publishing`` and swapped in only once complete, so a job can read the output it
    is replacing, and an interrupted write leaves the previous output readable. Replaced outputs are archived under
    ``_superseded``. Only one job may write to a directory at a time.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else fresh_folder(spark)
        self._may_have_drafts = True

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}"

    def replace(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Replace the entire output ``name`` with the directory that ``write_fn`` creates at the path passed to it.

        New outputs skip staging, since renaming a directory on an object store requires a copy.
        """
        self.finish_publishing()
        if filesystem.exists(self.spark, self.path(name)):
            self._require_inside(name)
            self._publish(
                name,
                lambda staging_dir: write_fn(
                    f"{staging_dir}/{_FOLDER_PARTITION_PREFIX}"
                ),
            )
        else:
            write_fn(self.path(name))
            log.info("wrote %s", self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table, replacing any existing one, and read it back."""
        self.replace(name, df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_once(
        self, name: str, build_fn: Callable[[], DataFrame], fingerprint: str
    ) -> DataFrame:
        """Build, write and return the table ``name``, or reuse a completed one with the same ``fingerprint``.

        ``fingerprint`` must change whenever any of the table's inputs change.
        """
        self.finish_publishing()
        fingerprint_path = f"{self.path(name)}/_ORIGIN"
        is_complete = all(
            filesystem.exists(self.spark, path)
            for path in (f"{self.path(name)}/_SUCCESS", fingerprint_path)
        )
        if (
            is_complete
            and filesystem.read_text(self.spark, fingerprint_path) == fingerprint
        ):
            return self.spark.read.parquet(self.path(name))
        written_df = self.write(name, build_fn())
        filesystem.publish_text(self.spark, fingerprint_path, fingerprint)
        return written_df

    def _swap(self, staged_path: str, name: str, run_id: str) -> None:
        """Replace ``name`` with a fully staged directory. CSV exports retain any files not written by Spark."""
        target_path = self.path(name)
        archive_path = self.path(f"_superseded/{run_id}/{name}")
        if filesystem.exists(self.spark, target_path):
            existing_entries = (
                []
                if staged_path.endswith(_FOLDER_PARTITION_PREFIX)
                else filesystem.list_names(self.spark, target_path)
            )
            for non_spark_entry in (
                entry
                for entry in existing_entries
                if not _SPARK_OUTPUT_FILE_PATTERN.fullmatch(entry)
            ):
                filesystem.rename(
                    self.spark,
                    f"{target_path}/{non_spark_entry}",
                    f"{staged_path}/{non_spark_entry}",
                )
            filesystem.rename(self.spark, target_path, archive_path)
        filesystem.rename(self.spark, staged_path, target_path)
        # Spark caches data by path and would keep returning stale rows without a refresh.
        self.spark.catalog.refreshByPath(target_path)
        log.info("wrote %s", target_path)

    def _require_inside(self, name: str) -> None:
        if {"", ".", ".."} & set(name.split("/")) or filesystem.is_file(
            self.spark, self.path(name)
        ):
            raise ValueError(f"{name!r} must name a folder inside the output folder")

    def finish_publishing(self) -> None:
        """Commit any fully staged outputs, including those left by an interrupted run."""
        staging_root = self.path("_publishing")
        with _SWAP_LOCK:
            if self._may_have_drafts and filesystem.exists(self.spark, staging_root):
                for marker_path in filesystem.glob_paths(
                    self.spark, f"{filesystem.literally(staging_root)}/*/_TARGET"
                ):
                    staging_dir, prefix = marker_path.removesuffix(
                        "/_TARGET"
                    ), filesystem.read_text(self.spark, marker_path)
                    run_id = staging_dir.rpartition("/")[2]
                    for partition_dir in (
                        entry
                        for entry in filesystem.list_names(self.spark, staging_dir)
                        if "=" in entry
                    ):
                        self._swap(
                            f"{staging_dir}/{partition_dir}",
                            prefix + partition_dir.partition("=")[2],
                            run_id,
                        )
                    filesystem.rename(
                        self.spark,
                        staging_dir,
                        self.path(f"_superseded/{run_id}/_published"),
                    )
            self._may_have_drafts = False

    def _publish(self, prefix: str, write_fn: Callable[[str], None]) -> list[str]:
        self.finish_publishing()
        write_fn(staging_dir := self.path(f"_publishing/{uuid.uuid4().hex}"))
        names = [
            prefix + entry.partition("=")[2]
            for entry in filesystem.list_names(self.spark, staging_dir)
            if "=" in entry
        ]
        for name in names:
            self._require_inside(name)
        with _SWAP_LOCK:
            self._may_have_drafts = True
            filesystem.publish_text(self.spark, f"{staging_dir}/_TARGET", prefix)
            self.finish_publishing()
        return names

    def publish_csv(
        self, name: str, df: DataFrame, byte_order_mark: bool = False
    ) -> None:
        """Write UTF-8 CSV with a header, replacing any previous export. NULLs and empty strings become empty fields."""
        self._require_inside(name)
        self._publish(
            name,
            lambda staging_dir: _write_csv(
                df, f"{staging_dir}/whole=", [], byte_order_mark
            ),
        )

    def publish_csv_by(
        self,
        prefix: str,
        column: str,
        df: DataFrame,
        byte_order_mark: bool = False,
        is_clustered: bool = False,
    ) -> list[str]:
        """Publish one CSV export named ``<prefix><value>`` per value of a low-cardinality column; return the names.

        Set ``is_clustered`` to skip the shuffle when each task already holds only a few distinct values.
        """
        self._require_inside(f"{prefix}0")
        clustered_df = df if is_clustered else df.hint("rebalance", column)
        return self._publish(
            prefix,
            lambda staging_dir: _write_csv(
                clustered_df, staging_dir, [column], byte_order_mark
            ),
        )

    def read_csv(
        self, names: Sequence[str], schema: StructType, with_file: bool = False
    ) -> DataFrame:
        """Read back the named CSV exports, failing on any header or value that does not match ``schema``."""
        if not names:
            return create_empty_df(self.spark, schema).selectExpr(
                "*", *["'' AS file"] * with_file
            )
        part_globs = [
            f"{filesystem.literally(self.path(name))}/{_PART_FILE_GLOB}"
            for name in names
        ]
        df = self.spark.read.csv(
            part_globs,
            schema,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            **_CSV_WRITE_OPTIONS,
        )
        return df.selectExpr("*", *["_metadata.file_path AS file"] * with_file)
