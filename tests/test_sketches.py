"""Check that sketch estimates match the exact results within their error bounds."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    collect_by_key,
    connect_duckdb,
    rows_of,
    get_sample_folder,
    read_table_rows,
)
from wardflow.plans.export import queries, sketches
from wardflow.sql_statements import expand_placeholders

EXACT_PATIENT_COUNTS_SQL = """
SELECT department, coalesce(month, 'all'), count(*), count(DISTINCT patient_external_id)
FROM (SELECT *, left(admission_date, 7) AS month FROM ${passing_admissions})
GROUP BY GROUPING SETS ((department, month), (department))
"""
EXACT_STAY_LENGTHS_SQL = """
SELECT department, list(days)
FROM (
    SELECT DISTINCT patient_external_id, admission_date, department,
        try_cast(discharge_date AS DATE) - ${real_admission_date} AS days
    FROM ${passing_admissions}
    WHERE regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
WHERE days >= 0
GROUP BY 1
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_sample_folder("sf0.1")


def test_distinct_patients(spark, folder):
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(folder)
        .sql(expand_placeholders(EXACT_PATIENT_COUNTS_SQL))
        .fetchall()
    }
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_patients(spark, folder).collect()
    }

    assert {key: n_rows for key, (n_rows, _) in estimated.items()} == {
        key: n for key, (n, _) in exact.items()
    }
    for key, (_, n_patients) in exact.items():
        assert abs(estimated[key][1] - n_patients) <= max(0.05 * n_patients, 2)


def test_stay_percentiles(spark, folder):
    exact = dict(
        connect_duckdb(folder)
        .sql(expand_placeholders(EXACT_STAY_LENGTHS_SQL))
        .fetchall()
    )
    estimated = collect_by_key(
        queries.approx_stay_percentiles(spark, folder), "department"
    )

    assert {name: row["n_stays"] for name, row in estimated.items()} == {
        name: len(d) for name, d in exact.items()
    }
    for department, stay_lengths in exact.items():
        for percentile in (50, 90, 99):
            days = estimated[department][f"p{percentile}_days"]
            assert days in stay_lengths
            assert (
                sum(length <= days for length in stay_lengths) / len(stay_lengths)
                >= percentile / 100 - 0.005
            )
            assert (
                sum(length < days for length in stay_lengths) / len(stay_lengths)
                <= percentile / 100 + 0.005
            )


def assert_heavy_hitters(estimated, exact):
    total = exact.total()
    heavy_hitters = {row["patient_external_id"]: row for row in estimated}
    assert {
        patient_id for patient_id, n in exact.items() if n >= 0.001 * total
    } <= heavy_hitters.keys()
    for patient_id, row in heavy_hitters.items():
        assert exact[patient_id] >= 0.0005 * total and row["total_rows"] == total
        assert abs(row["approx_rows"] - exact[patient_id]) <= 0.0005 * total


def test_frequent_patients(spark, folder):
    ids = [
        row["patient_external_id"] for row in read_table_rows(folder, "admission_rows")
    ]
    exact = Counter(patient_id for patient_id in ids if patient_id is not None)
    assert_heavy_hitters(
        rows_of(queries.approx_frequent_patients(spark, folder)), exact
    )


def test_near_threshold_ids_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    patient_id = when(row_id % 1000 == 0, "just frequent").when(
        row_id % 2100 == 1, "just rare"
    )
    df = spark.range(0, 400_000, 1, 16).select(
        patient_id.otherwise(row_id.cast("string")).alias("patient_external_id")
    )
    assert_heavy_hitters(
        rows_of(sketches.find_frequent_patients(df)),
        Counter(df.toArrow().column(0).to_pylist()),
    )
