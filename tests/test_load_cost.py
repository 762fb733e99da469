"""Tests for the shuffle cost and disk usage of repeated loads. All patient data is synthetic."""

import re
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql.functions import col, lit

from tests.samples import ADMISSIONS_CSV, PATIENTS_CSV
from tests.support import assert_same_rows, executed_plan
from wardflow.operators.dedup import deduplicate_hot_keys
from wardflow.plans.export import screening
from wardflow.plans.export.load import read_export_tables, load_export, get_load_status


@pytest.fixture
def files(tmp_path):
    (tmp_path / "patients.csv").write_bytes(PATIENTS_CSV.encode())
    (tmp_path / "admissions.csv").write_bytes(ADMISSIONS_CSV.encode())
    return str(tmp_path / "patients.csv"), str(tmp_path / "admissions.csv")


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the columns and physical plan of each DataFrame written during a test."""
    plans = []
    dataframe_class = type(spark.range(0))
    capture_lock = Lock()
    original_write = dataframe_class.write.fget

    def write_spy(df):
        with capture_lock:
            plans.append((df.columns, executed_plan(df)))
        return original_write(df)

    monkeypatch.setattr(dataframe_class, "write", property(write_spy))
    return plans


def test_load_parses_once_and_upserts_without_shuffle(
    warehouse, files, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    load_export(warehouse, *files)
    written_plans.clear()
    load_export(warehouse, *files)

    (upsert_plan,) = [plan for columns, plan in written_plans if "action" in columns]
    assert "Exchange" not in upsert_plan
    assert sum(plan.count("FileScan csv") for _, plan in written_plans) == 2


def test_load_status_prunes_unused_columns_after_repeated_loads(
    warehouse, files, configure
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    for run_id in ("first", "second"):
        load_export(warehouse, *files, run_id=run_id)

    status_df = get_load_status(warehouse, "second")
    plans = executed_plan(status_df) + executed_plan(
        warehouse.patients.read().select("created_at")
    )
    schemas = re.findall("ReadSchema: (.*)", plans)
    assert schemas and not any("diagnosis_description" in schema for schema in schemas)
    assert status_df.collect() == [("success", False, 3, 3, 2, 1, 6, 4)]


def test_load_removes_scratch_tables_even_on_failure(warehouse, files, monkeypatch):
    def fail(*_):
        assert list(Path(warehouse.root).glob("scratch-*/*/*.parquet"))
        raise OSError("disk full")

    load_export(warehouse, *files)
    monkeypatch.setattr(warehouse.rejects, "append", fail)
    with pytest.raises(OSError, match="disk full"):
        load_export(warehouse, *files)
    assert not list(Path(warehouse.root).glob("scratch-*"))


@pytest.mark.parametrize("n_rounds", [0.5, 2])
def test_parsed_export_is_independent_of_task_count(
    warehouse, awkward_dir, monkeypatch, n_rounds
):
    export = read_export_tables(warehouse.spark, awkward_dir)
    cores = warehouse.spark.sparkContext.defaultParallelism
    n_rows = export.patient_rows.count() + export.admission_rows.count()
    monkeypatch.setattr(screening, "ROWS_PER_TASK", n_rows / (n_rounds * cores))
    with warehouse.scratch_tables() as scratch:
        documents_df, rejects_df = export.parsed_once(scratch).documents_and_rejects(
            keep=scratch
        )
        assert_same_rows(documents_df.toArrow(), export.documents().toArrow())
        assert_same_rows(rejects_df.toArrow(), export.rejects().toArrow())


def test_only_hot_keys_are_deduplicated_before_shuffle(spark):
    uniform_df = spark.range(40_000).select(
        (col("id") % 20_000).alias("owner"), lit(0).alias("day"), "id"
    )
    hot_key_df = spark.range(20_000).select(lit(-1), col("id") % 3, "id")
    deduplicated_df = deduplicate_hot_keys(
        uniform_df.union(hot_key_df), ["owner", "day"], ["owner"]
    )

    assert sorted(deduplicated_df.filter("owner = -1").collect()) == [
        (-1, 0, 0),
        (-1, 1, 1),
        (-1, 2, 2),
    ]
    assert (
        deduplicated_df.select("owner").distinct().count() == 20_001
        and deduplicated_df.count() > 39_900
    )
