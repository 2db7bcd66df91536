"""Test reading and writing CSV with per-file headers. The malformed files are synthetic."""

import csv
import datetime
import io
import random

import pyarrow.parquet as pq
import pytest

from streetflux.operators.history import CSV_NAMES
from streetflux.plans import published_files, weather
from streetflux.sources import filesystem
from tests.support import (
    assert_rows,
    assert_same_table,
    run_sql_statement,
    get_executed_plan,
    read_input_table,
    append_input_file,
    setting,
)


def generate_csv_text(seed: int, num_records: int) -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(["a", 'b "c"', "a", ""][: 1 + seed % 4])
    for _ in range(num_records):
        fragments = ["x", " ", ",", '"', "\n", "\r\n", "\\", "đ", "NA"]
        writer.writerow(
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            for _ in range(rng.randrange(6))
        )
    return rng.choice(["", "\ufeff", "\ufeff\n"]) + (
        buffer.getvalue().rstrip("\r\n") if seed % 3 else buffer.getvalue()
    )


CSV_TEXTS = [generate_csv_text(seed, 1_200 if seed == 3 else 30) for seed in range(12)]
CSV_TEXTS += ["", "only,a,header\n", 'wide\n"' + 'y""\n' * 20_000 + '"']
CSV_TEXTS += ["size,note\n" + '5" pipe,"two\nlines"\n6",plain\n7,8\n' * 300]


def expected_cells() -> list[tuple]:
    cells = []
    for file_id, text in enumerate(CSV_TEXTS, start=1):
        header, *records = [
            row
            for row in csv.reader(io.StringIO(text.lstrip("\ufeff"), newline=""))
            if row
        ] or [[]]
        for record_no, record in enumerate(records):
            cells += [
                (file_id, record_no, n, name, record[n] if n < len(record) else None)
                for n, name in enumerate(header)
            ]
    return cells


def write_folder(folder, texts) -> str:
    folder.mkdir()
    for index, text in enumerate(texts):
        (folder / f"{index:03d}.csv").write_text(text, newline="")
    return str(folder)


def test_csv_scan_matches_stdlib_csv_reader(spark, tmp_path):
    append_input_file(
        tmp_path,
        "csv_files",
        [{"file_id": n, "csv_text": text} for n, text in enumerate([None, *CSV_TEXTS])],
    )
    assert_rows(
        published_files.csv_scan_strings(spark, str(tmp_path)), expected_cells()
    )


def test_csv_scan_reads_files_across_input_splits(spark, tmp_path):
    folder = write_folder(tmp_path / "in", CSV_TEXTS)
    with setting(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        cells_df = published_files.csv_scan_strings(spark, "", csv_path=folder)
    empty_file_id = CSV_TEXTS.index("") + 1
    assert_rows(
        cells_df,
        [
            (file_id - (file_id > empty_file_id), *rest)
            for file_id, *rest in expected_cells()
        ],
    )


def test_missing_input_error_names_path_or_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        weather.weather_file_enrichment(
            spark, str(tmp_path), csv_path=str(tmp_path / "nowhere")
        )
    with pytest.raises(FileNotFoundError, match="csv_files"):
        published_files.csv_scan_strings(spark, str(tmp_path))


def test_bad_cells_are_counted_and_reported(spark, tmp_path):
    text = "lat,currentSpeed,incidentFlag,timeStamp,name,current_speed\n1,x,1.0,2511070819, ,2\n--,x,2,nan,NA,\n3"
    append_input_file(
        tmp_path, "csv_files", [{"file_id": 1, "kind": "traffic", "csv_text": text}]
    )
    loaded_df = published_files.traffic_csv_load(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_rows(
        loaded_df.select(
            "record_no",
            "lat",
            "current_speed",
            "incident_flag",
            "snapshot_ts",
            "name",
            "bad_cells",
        ),
        [
            (0, 1.0, 2.0, 1, datetime.datetime(2025, 11, 7, 8, 19), " ", 0),
            (1, None, None, None, None, None, 3),
            (2, 3.0, None, None, None, None, 0),
        ],
    )
    assert pq.read_table(tmp_path / "out" / "traffic_bad_records")[
        "record_no"
    ].to_pylist() == [1]


def test_folder_preview_matches_table_preview(spark, tiny_data, tmp_path):
    files = sorted(
        read_input_table(tiny_data, "csv_files").to_pylist(),
        key=lambda file: file["file_id"],
    )
    paths = {
        f"{kind}_path": write_folder(
            tmp_path / kind,
            [file["csv_text"] or "" for file in files if file["kind"] == kind],
        )
        for kind in ("traffic", "weather")
    }
    preview_df = published_files.dataset_preview(spark, "", **paths)
    assert_same_table(
        preview_df.drop("file_id"),
        run_sql_statement(tiny_data, "dataset_preview").drop_columns("file_id"),
    )


def test_enrichment_preserves_per_file_columns_and_record_order(
    spark, small_data, tmp_path
):
    enriched = (
        weather.weather_file_enrichment(spark, small_data, str(tmp_path))
        .orderBy("record_no")
        .collect()
    )
    layouts = run_sql_statement(small_data, "prune_empty_columns").to_pylist()
    assert len(list((tmp_path / "enriched_files").glob("[!._]*"))) == len(layouts)
    weather.weather_output_manifest(spark, small_data, str(tmp_path / "again"))
    manifest = {
        row["file_id"]: row
        for row in pq.read_table(tmp_path / "again" / "output_manifest").to_pylist()
    }
    for layout in layouts:
        entry = manifest[layout["file_id"]]
        (part_file,) = (tmp_path / entry["output_name"]).glob("part-*")
        written_rows = list(csv.DictReader(part_file.open(newline="")))
        assert (
            len(written_rows) == entry["written_rows"]
            and entry["file_name"] in entry["output_name"]
        )
        assert list(written_rows[0]) == [
            CSV_NAMES.get(name, name) for name in layout["kept_columns"].split(",")
        ]
        expected = [
            (row.name or "", row.latitude_lookup)
            for row in enriched
            if row.file_id == layout["file_id"]
        ]
        assert [
            (row["name"], float(row["latitude_lookup"])) for row in written_rows
        ] == expected
    skipped_count = pq.read_table(tmp_path / "unlocated_records").num_rows
    assert (
        skipped_count + len(enriched)
        == run_sql_statement(small_data, "traffic_csv_load").num_rows
    )


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    texts = ["speed,code,note\n1.5,7,\nNA,8,", "Speed,code,a.b\n2,x,1e2"]
    append_input_file(
        tmp_path,
        "csv_files",
        [
            {"file_id": n, "kind": "traffic", "csv_text": text}
            for n, text in enumerate(texts)
        ],
    )
    df = published_files.csv_scan_typed(spark, str(tmp_path))
    assert df.dtypes[2:] == [
        ("Speed", "double"),
        ("code", "string"),
        ("a.b", "double"),
        ("note", "double"),
    ]
    assert_rows(
        df,
        [
            (0, 0, 1.5, "7", None, None),
            (0, 1, None, "8", None, None),
            (1, 0, 2.0, "x", 100.0, None),
        ],
    )
    assert published_files.csv_scan_typed(
        spark, str(tmp_path), kind="weather"
    ).isEmpty()


def test_schema_inference_accepts_arbitrary_column_names(spark, tmp_path):
    append_input_file(
        tmp_path,
        "csv_files",
        [{"file_id": 1, "kind": "traffic", "csv_text": ",cells,x,_x\n1,a,2,3"}],
    )
    df = published_files.csv_scan_typed(spark, str(tmp_path))
    assert df.columns[2:] == ["column_0", "cells", "x", "_x"]
    assert_rows(df, [(1, 0, 1, "a", 2, 3)])


def test_schema_inference_preserves_precision_and_colliding_columns(spark, tmp_path):
    lines = ["id,file_id,los,LOS,los_2,huge,mixed"]
    lines += [f"{10**17 + 1},7,a,b,c,{10**30},0.5", f"{10**17 + 2},,,,,1,{2**53 + 1}"]
    append_input_file(
        tmp_path,
        "csv_files",
        [{"file_id": 1, "kind": "traffic", "csv_text": "\n".join(lines)}],
    )
    df = published_files.csv_scan_typed(spark, str(tmp_path)).drop("record_no")
    assert df.columns == [
        "file_id",
        "id",
        "file_id_2",
        "los",
        "LOS_3",
        "los_2",
        "huge",
        "mixed",
    ]
    assert dict(df.dtypes)["id"] == "bigint"
    first = (7, "a", "b", "c", str(10**30), "0.5")
    second = (None, None, None, None, "1", str(2**53 + 1))
    assert_rows(df, [(1, 10**17 + 1, *first), (1, 10**17 + 2, *second)])
    with pytest.raises(ValueError, match="more than 6"):
        published_files.csv_scan_typed(spark, str(tmp_path), max_columns=6)


def test_file_that_spark_would_skip_raises_error(spark, tmp_path):
    folder = write_folder(tmp_path / "in", ["a\n1"])
    (tmp_path / "in" / "_wed.csv").write_text("a\n2")
    with pytest.raises(ValueError, match="_wed.csv"):
        published_files.csv_scan_strings(spark, "", csv_path=folder)
    assert (
        published_files.csv_scan_strings(
            spark, "", csv_path=f"{folder}/000.csv"
        ).count()
        == 1
    )


def test_preview_reads_only_required_files(spark, tmp_path):
    texts = ["header only"] * 3 + [f"n\n{number}" for number in range(3, 40)]
    append_input_file(
        tmp_path,
        "csv_files",
        [
            {"file_id": n, "kind": "traffic", "csv_text": text}
            for n, text in enumerate(texts)
        ],
    )
    for path in (write_folder(tmp_path / "in", texts), None):
        preview_df = published_files.dataset_preview(
            spark, str(tmp_path), path, positions={"traffic": [1]}
        )
        assert_rows(preview_df.select("row_position", "cell"), [(1, "4")])
    with setting(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThanOrEqual(file_id,7)" in get_executed_plan(preview_df)


def test_manifest_lists_every_file_with_unique_output_names(spark, tmp_path):
    csv_with_coordinates = "lat,lon\n1,2\n,\n1,2"
    files = [
        (name, csv_with_coordinates)
        for name in ("_mon day.v2.CSV", "_mon day.v2.CSV", "../a:[=%]", "x" * 300)
    ]
    files += [("null.csv", None), ("unlocated.csv", "lat\n1")]
    rows = [
        {"file_id": n, "file_name": name, "csv_text": text}
        for n, (name, text) in enumerate(files)
    ]
    append_input_file(
        tmp_path, "csv_files", [{**row, "kind": "traffic"} for row in rows]
    )
    append_input_file(tmp_path, "weather_replies", [])
    manifest_df = weather.weather_output_manifest(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    stems = ["0-_mon day.v2", "1-_mon day.v2", "2-.._a_____", "3-" + "x" * 200]
    expected_outputs = [
        (f"enriched_files/file={stem}.csv", 3, 2, 1, 2) for stem in stems
    ]
    assert_rows(
        manifest_df.drop("file_id", "file_name"),
        [*expected_outputs, (None, 0, 0, 0, 0), (None, 1, 0, 1, 0)],
    )
    assert all(
        len(list((tmp_path / "out" / name).glob("part-*"))) == 1
        for name, *_ in expected_outputs
    )


def test_output_naming_avoids_per_file_filesystem_calls(spark, tmp_path, monkeypatch):
    names = [f"{chr(code)}.csv" for code in (*range(1, 128), 0x110, 0x1F697)]
    rows = [
        dict(file_id=n, kind="traffic", file_name=name, csv_text="lat,lon\n1,2")
        for n, name in enumerate(names)
    ]
    append_input_file(tmp_path, "csv_files", rows)
    append_input_file(tmp_path, "weather_replies", [])
    calls, original_resolve = [], filesystem._resolve
    monkeypatch.setattr(
        filesystem,
        "_resolve",
        lambda *args: calls.append(args) or original_resolve(*args),
    )
    manifest = weather.weather_output_manifest(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    assert len(calls) < 10
    assert {tmp_path / "out" / row.output_name for row in manifest} == set(
        tmp_path.glob("out/enriched_files/file=*")
    )


def test_output_name_is_stable_when_input_file_is_added(spark, tmp_path):
    append_input_file(tmp_path, "weather_replies", [])
    folder = write_folder(tmp_path / "in", [])
    names_by_run = []
    for day in ("monday +1", "friday"):
        (tmp_path / "in" / f"{day}.csv").write_text("lat,lon\n1,2")
        weather.weather_file_enrichment(
            spark, str(tmp_path), str(tmp_path / "out"), csv_path=folder
        )
        names_by_run.append(
            {path.name for path in (tmp_path / "out" / "enriched_files").glob("*.csv")}
        )
    (monday_output,) = names_by_run[0]
    assert (
        monday_output.endswith("-monday +1.csv") and names_by_run[0] < names_by_run[1]
    )
