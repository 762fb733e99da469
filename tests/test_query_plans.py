"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from tests.support import executed_plan, get_sample_folder
from wardflow.named_queries import named_queries
from wardflow.operators import ordering


@pytest.fixture
def plan_of(spark, configure, checkpoint_plans):
    """Return a function that gets a named query's physical plan, followed by the plans of its checkpoints."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def get_plans(name):
        result_df = named_queries()[name](spark, get_sample_folder("sf0.001"))
        return "\n".join([executed_plan(result_df), *checkpoint_plans])

    return get_plans


@pytest.mark.parametrize(
    "name",
    [
        "active_alerts",
        "admissions_by_category",
        "classifier_queue",
        "operations_overview",
        "page_admissions",
        "page_patients",
        "radiograph_vs_diagnosis",
        "stratified_split",
    ],
)
def test_totals_and_positions_avoid_cross_joins_global_windows_and_python_udfs(
    plan_of, name, monkeypatch
):
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", 0)
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["admissions_rollup", "case_mix_by_age", "page_admissions", "page_patients"]
)
def test_unused_nested_fields_are_pruned(plan_of, name):
    schemas = re.findall("ReadSchema: (.*)", plan_of(name))
    assert schemas and not any("diagnosis_description" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name", ["class_weights", "stratified_split", "dataset_inventory"]
)
def test_path_only_queries_do_not_read_image_content(plan_of, name):
    assert set(re.findall("ReadSchema: (.*)", plan_of(name))) == {"struct<path:string>"}


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("patient_detail", "EqualTo(external_id,HOSP-000000)"),
        ("active_alerts", "GreaterThanOrEqual(triage.triaged_at,2026-02-28T00:00)"),
        ("threshold_sweep", "EqualTo(split,val)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("validate_admissions", 0),
        ("check_file_headers", 0),
        ("clean_admissions", 1),
        ("admissions_rollup", 1),
    ],
)
def test_number_of_shuffles(plan_of, name, n_shuffles):
    assert plan_of(name).count("Exchange") == n_shuffles


@pytest.mark.parametrize(
    "name, n_scans",
    [
        ("active_alerts", 3),
        ("admissions_by_department", 2),
        ("augment_images", 1),
        ("classifier_queue", 1),
        ("inbox_quality_backfill", 1),
        ("page_admissions", 1),
        ("quality_history", 1),
    ],
)
def test_each_table_is_scanned_once(plan_of, name, n_scans):
    assert plan_of(name).count("FileScan") == n_scans


def test_only_scored_radiographs_are_reaggregated(plan_of, checkpoint_plans):
    plan_of("set_classifications")
    (aggregation_plan,) = [plan for plan in checkpoint_plans if "collect_list" in plan]
    assert re.findall(r"Join .*\], (\w+)", aggregation_plan) == ["Inner"]
