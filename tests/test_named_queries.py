"""Check that every named query with a SQL equivalent exactly matches DuckDB's result for that SQL."""

import pytest

from tests.support import assert_same_rows, connect_duckdb, get_sample_folder
from wardflow.named_queries import named_queries
from wardflow.operators import ordering
from wardflow.sql_statements import load_statement, find_statement_files

SQL_QUERY_NAMES = sorted(named_queries().keys() & find_statement_files().keys())


def assert_query_matches_sql(spark, name, folder):
    expected = connect_duckdb(folder).sql(load_statement(name)).to_arrow_table()
    assert_same_rows(named_queries()[name](spark, folder).toArrow(), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_sql_on_sample_tables(spark, name):
    assert assert_query_matches_sql(spark, name, get_sample_folder("sf0.01")) > 0


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_sql_on_edge_case_tables_in_dst_timezone(
    spark, configure, awkward_dir, name, monkeypatch
):
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", 0)
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert assert_query_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("admissions_rollup", 1),
        ("operations_overview", 1),
        ("class_weights", 3),
        ("triage_rule_hits", 11),
        ("latest_run", 0),
        ("latest_quality", 0),
        ("page_patients", 0),
        ("page_admissions", 0),
        ("stream_file_pairs", 0),
        ("stream_flat_inbox", 0),
        ("export_quality", 2),
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name, n_rows):
    assert assert_query_matches_sql(spark, name, empty_dir) == n_rows


def test_every_named_query_has_docstring():
    assert all(query.__doc__ for query in named_queries().values())
