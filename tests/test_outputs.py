"""Overwriting an output deletes nothing, and a failure at any step loses neither the old rows nor the new ones."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from streetflux.concurrency import run_concurrently
from streetflux.operators.frames import cached
from streetflux.plans.weather import weather_file_enrichment
from streetflux.sources import filesystem
from streetflux.sources.output import OutputDirectory
from tests.support import assert_rows, append_input_file, stop_at

# Overwrite steps: mark the staged table complete, archive the previous table, then move the staged table into place.
PUBLISH_STEPS = [
    ("publish_text", "_TARGET"),
    ("rename", "out/numbers"),
    ("rename", "_publishing"),
]


@pytest.fixture
def output(spark, tmp_path) -> OutputDirectory:
    output = OutputDirectory(spark, tmp_path / "out")
    output.write("numbers", spark.range(3))
    return output


def numbers(output: OutputDirectory, name: str = "numbers") -> list[int]:
    return sorted(pq.read_table(output.path(name))["id"].to_pylist())


def parts(directory: str | Path) -> set[tuple[str, bytes]]:
    return {(path.name, path.read_bytes()) for path in Path(directory).rglob("part-*")}


def test_first_write_creates_only_the_target_directory(output):
    assert [path.name for path in Path(output.folder).iterdir()] == ["numbers"]


def test_overwrite_can_read_from_previous_table_and_archives_it(spark, output):
    previous_parts = parts(output.folder)
    Path(output.path("numbers/_notes.txt")).write_text("mine")
    written_df = output.write(
        "numbers",
        spark.read.parquet(output.path("numbers")).selectExpr("id + 10 AS id"),
    )
    assert_rows(written_df, [(10,), (11,), (12,)])
    (archive_dir,) = Path(output.folder).glob("_superseded/*/numbers")
    assert (
        parts(archive_dir) == previous_parts
        and (archive_dir / "_notes.txt").read_text() == "mine"
    )


def test_task_failure_during_write_preserves_previous_table(spark, output):
    with pytest.raises(Exception, match="stopped"):
        output.write(
            "numbers",
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('stopped')) AS id"
            ),
        )
    OutputDirectory(spark, output.folder).finish_publishing()
    assert numbers(output) == [0, 1, 2]


@pytest.mark.parametrize("function, path_part", PUBLISH_STEPS)
def test_recovery_yields_previous_table_or_complete_staged_table(
    spark, output, monkeypatch, function, path_part
):
    with stop_at(monkeypatch, filesystem, function, path_part):
        output.write("numbers", spark.range(5, 7))
    OutputDirectory(spark, output.folder).finish_publishing()
    assert numbers(output) == ([5, 6] if function == "rename" else [0, 1, 2])


@pytest.mark.parametrize("function, path_part", PUBLISH_STEPS)
def test_stale_staged_table_never_overwrites_newer_table(
    spark, output, monkeypatch, function, path_part
):
    with stop_at(monkeypatch, filesystem, function, path_part):
        output.write("numbers", spark.range(5, 7))
    output.write("numbers", spark.range(8, 9))
    OutputDirectory(spark, output.folder).finish_publishing()
    assert numbers(output) == [8]


def test_stage_is_not_considered_complete_while_overwrite_is_pending(
    spark, output, monkeypatch
):
    output.write_once("numbers", lambda: spark.range(1), "first")
    with stop_at(monkeypatch, filesystem, "rename", "out/numbers"):
        output.write_once("numbers", lambda: spark.range(5, 7), "second")
    rerun_output = OutputDirectory(spark, output.folder)
    stage_df = rerun_output.write_once("numbers", lambda: spark.range(1), "first")
    assert_rows(rerun_output.write("next_stage", stage_df), [(0,)])


def test_tables_can_be_overwritten_concurrently(spark, output):
    names = [f"table{index}" for index in range(6)]
    for size in (1, 2, 3):
        run_concurrently(
            spark,
            *(
                partial(output.write, name, spark.range(size, numPartitions=1))
                for name in names
            ),
        )
    assert [numbers(output, name) for name in names] == [[0, 1, 2]] * 6


def test_overwrite_does_not_return_stale_cached_rows(spark, output):
    with cached(output.write("numbers", spark.range(2))) as previous_df:
        assert previous_df.count() == 2
        assert_rows(output.write("numbers", spark.range(7, 8)), [(7,)])


def test_write_rejects_and_preserves_existing_file_at_table_path(spark, output):
    Path(output.path("report")).write_text("mine")
    with pytest.raises(ValueError, match="must name a folder"):
        output.write("report", spark.range(1))
    assert Path(output.path("report")).read_text() == "mine"


def test_weather_outputs_survive_failed_rerun_and_are_archived_on_success(
    spark, tmp_path, monkeypatch
):
    append_input_file(tmp_path, "weather_replies", [])
    (csv_file := tmp_path / "sheet.csv").write_text("name,lat,lon\nearlier,1,2")
    enrich = partial(
        weather_file_enrichment,
        spark,
        str(tmp_path),
        str(tmp_path / "out"),
        csv_path=str(csv_file),
    )
    enrich()
    previous_parts = parts(enriched_dir := tmp_path / "out" / "enriched_files")
    csv_file.write_text("name,lat,lon\nlater,1,2")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            "streetflux.sources.csv_files._line",
            lambda cells: "string(raise_error('stopped'))",
        )
        enrich()
    assert parts(enriched_dir) == previous_parts
    enrich()
    ((_, content),) = parts(enriched_dir)
    assert b"later" in content and previous_parts < parts(
        tmp_path / "out" / "_superseded"
    )
