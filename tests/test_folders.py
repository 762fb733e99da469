"""Plain and Parquet-packed folders behave the same, and every file is ingested or reported. All data is synthetic."""

import os
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from tests.samples import ADMISSIONS_CSV, PATIENTS_CSV
from tests.support import encode_png, get_skip_reasons
from wardflow.plans.radiographs.ingest import ingest_folder, read_stored_images
from wardflow.schemas import PATIENT_COLUMNS
from wardflow.sources.folders import list_files
from wardflow.sources.inbox import read_in_parts, read_rows
from wardflow.storage.folder import Folder
from wardflow.streaming.flat_inbox import read_file_outcomes
from wardflow.streaming.inbox import watch_inbox_folder

SAMPLE_PNG = encode_png(np.zeros((2, 2)))


@pytest.fixture
def land():
    """Return a function that writes files to a plain or Parquet-packed folder, with mtimes one second apart."""
    mtimes = count(1_700_000_000)

    def write_files(folder, files):
        folder.mkdir(exist_ok=True)
        for (path, content), mtime in zip(files.items(), mtimes):
            content = content.encode() if isinstance(content, str) else content
            if folder.suffix == ".parquet":
                row = {
                    "path": [path],
                    "modified_at": [np.datetime64(mtime * 10**6, "us")],
                    "content": [content],
                }
                pq.write_table(pa.table(row), folder / f"{mtime}.parquet")
            else:
                (folder / path).parent.mkdir(parents=True, exist_ok=True)
                (folder / path).write_bytes(content)
                os.utime(folder / path, (mtime, mtime))
        return str(folder)

    return write_files


@pytest.mark.parametrize("name", ["pictures", "pictures.parquet"])
def test_empty_and_hidden_files_are_reported(warehouse, tmp_path, land, name):
    skipped = {
        "HOSP-000001_0.png": "bad signature",
        "_x.png": "bad name",
        ".y": "not png",
        "_a/.b/c": "in subfolder",
    }
    folder = land(
        tmp_path / name,
        {**dict.fromkeys(skipped, b""), "HOSP-000001_a.png": SAMPLE_PNG},
    )
    assert [
        row.original_filename for row in ingest_folder(warehouse, folder).collect()
    ] == ["HOSP-000001_a.png"]
    assert get_skip_reasons(warehouse) == skipped


def test_reingest_writes_only_new_and_changed_images(warehouse, tmp_path, land):
    def get_inodes():
        return {
            file.name: file.stat().st_ino
            for file in Path(warehouse.objects).glob("*/*")
        }

    unchanged, changed, new = (f"HOSP-000001_{name}.png" for name in "abc")
    ingest_folder(
        warehouse, land(tmp_path / "in", {unchanged: SAMPLE_PNG, changed: SAMPLE_PNG})
    )
    before = get_inodes()
    assert (
        ingest_folder(
            warehouse, land(tmp_path / "in", {changed: SAMPLE_PNG[:9], new: SAMPLE_PNG})
        ).count()
        == 3
    )

    assert {
        name for name, inode in get_inodes().items() if before.get(name) != inode
    } == {changed, new}
    assert sorted(
        len(row.content) for row in read_stored_images(warehouse).collect()
    ) == [9, len(SAMPLE_PNG), len(SAMPLE_PNG)]


def test_key_rejected_by_filesystem_is_reported_with_fallback_path(
    warehouse, tmp_path, land
):
    name = f"HOSP-000001_{'long' * 99}.png"
    ingest_folder(warehouse, land(tmp_path / "in.parquet", {name: SAMPLE_PNG}))

    (entry,) = warehouse.catalog.read().collect()
    assert Path(warehouse.objects, entry.stored_as).read_bytes() == SAMPLE_PNG
    assert get_skip_reasons(warehouse) == {name: f"stored as {entry.stored_as}"}
    assert read_stored_images(warehouse).collect() == [
        (f"HOSP-000001/{name}", SAMPLE_PNG)
    ]


@pytest.mark.parametrize("name", ["inbox", "inbox.parquet"])
def test_inbox_loads_pairs_in_order_and_reports_skipped_files(
    warehouse, tmp_path, land, name
):
    non_export_files = {
        ".hidden": "not an export file",
        "7/notes.txt": "not an export file",
    }
    first_batch = {
        **dict.fromkeys([*non_export_files, "7/admissions.csv"], ""),
        "old/patients.csv": "",
        "7/patients.csv": PATIENTS_CSV,
    }
    first_batch |= {"patients.csv": PATIENTS_CSV, "admissions.csv": ADMISSIONS_CSV}
    updated_csv = PATIENTS_CSV.replace("Ben", "Bo")
    second_batch = {
        "7/admissions.csv": ADMISSIONS_CSV,
        "admissions.csv": ADMISSIONS_CSV,
        "patients.csv": updated_csv,
    }
    for files in (first_batch, second_batch, {}):
        watch_inbox_folder(warehouse, land(tmp_path / name, files)).awaitTermination()

    assert sorted(
        warehouse.runs.read()
        .select("run_id", "trigger_type", "status", "records_processed")
        .collect()
    ) == [
        ("watcher-7", "watcher", "failed", 0),
        ("watcher-flat-1", "watcher", "success", 3),
        ("watcher-flat-2", "watcher", "success", 3),
    ]
    assert sorted(row.name for row in warehouse.patients.read().collect()) == [
        'Ana "A", Test',
        "Bo Test",
    ]
    assert get_skip_reasons(warehouse) == {
        **non_export_files,
        "old/patients.csv": "not in a numbered drop",
        "7/admissions.csv": "already delivered in this drop",
    }


def test_files_arriving_during_crash_are_loaded_exactly_once(
    warehouse, tmp_path, land, monkeypatch
):
    def fail(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(warehouse.runs, "upsert", fail)
        watch_inbox_folder(
            warehouse, land(tmp_path / "inbox", {"patients.csv": PATIENTS_CSV})
        ).awaitTermination()
    watch_inbox_folder(
        warehouse, land(tmp_path / "inbox", {"admissions.csv": ADMISSIONS_CSV})
    ).awaitTermination()

    assert sorted(read_file_outcomes(warehouse).drop("drop_id").collect()) == [
        ("admissions.csv", "loaded", 1, 1, 2),
        ("patients.csv", "loaded", 1, 2, 1),
    ]


def test_missing_inbox_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        watch_inbox_folder(warehouse, str(tmp_path / "absent"))


@pytest.mark.parametrize("part_bytes", [7, 100])
def test_each_line_belongs_to_exactly_one_file_split(spark, tmp_path, land, part_bytes):
    ids = [str(i) * (i % 9 + 1) for i in range(200)]
    text = "\N{BYTE ORDER MARK} \r\n\n" + "\r\n".join([",".join(PATIENT_COLUMNS), *ids])
    folder = Folder(land(tmp_path / "inbox", {"patients.csv": text}))
    splits_df = read_in_parts(list_files(spark, folder), folder, part_bytes)
    files_df = splits_df.withColumns(
        {"drop_id": lit(1), "file_name": col("path"), "arrived_at": col("modified_at")}
    )

    assert splits_df.select(F.max(length("content"))).first()[0] < part_bytes + 80
    assert sorted(
        row.external_id for row in read_rows(files_df, "patients.csv").collect()
    ) == sorted(ids)
