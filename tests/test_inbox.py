"""Tests for parsing CSV files delivered to the inbox. All patient data is synthetic."""

import csv
import io
import random

import pytest

from tests.support import collect_by_key
from wardflow.plans.export.deliveries import read_delivered_rows
from wardflow.schemas import INBOX_FILE, PATIENT_COLUMNS
from wardflow.sources.inbox import LINES_PER_BLOCK, inspect_headers, read_rows

HEADER = ",".join(PATIENT_COLUMNS)


@pytest.fixture
def delivered(frame):
    def make_files_df(*contents):
        files = [
            {"drop_id": n, "file_name": "patients.csv", "content": text}
            for n, text in enumerate(contents)
        ]
        return frame(files, INBOX_FILE)

    return make_files_df


def test_fields_are_split_unquoted_and_padded(delivered):
    long_name = 'a "b", ' * 20_000
    expected_by_line = {
        '1,"Test, ""Ana""", x ,"",': ("1", 'Test, "Ana"', " x ", None, None),
        "2": ("2", None, None, None, None),
        "3,a,b,c,d,surplus": ("3", "a", "b", "c", "d"),
        '4,"""",",",\\N,\t': ("4", '"', ",", "\\N", "\t"),
        '5,"' + long_name.replace('"', '""') + '",b': ("5", long_name, "b", None, None),
    }
    files_df = delivered(
        "\ufeff\r\n  \r\n" + "\r\n \n".join([HEADER, *expected_by_line])
    )
    assert read_rows(files_df, "patients.csv").select(
        *PATIENT_COLUMNS
    ).collect() == list(expected_by_line.values())


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_random_fields_round_trip(delivered, quoting):
    rng = random.Random(quoting)
    rows = [
        ["".join(rng.choices('a ,"\\é\t', k=rng.randrange(5))) for _ in PATIENT_COLUMNS]
        for _ in range(1_500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([PATIENT_COLUMNS, *rows])
    parsed_df = read_rows(delivered(buffer.getvalue()), "patients.csv").select(
        *PATIENT_COLUMNS
    )
    assert parsed_df.collect() == [
        tuple(field or None for field in row) for row in rows
    ]


@pytest.mark.parametrize("n_lines", [0, LINES_PER_BLOCK, 2 * LINES_PER_BLOCK + 1])
def test_each_line_of_long_file_is_read_once(delivered, n_lines):
    parsed_df = read_rows(
        delivered("\n".join([HEADER, *map(str, range(n_lines))])), "patients.csv"
    )
    assert sorted(int(row.external_id) for row in parsed_df.collect()) == list(
        range(n_lines)
    )


def test_header_must_contain_each_column_exactly_once(delivered):
    files_df = delivered(
        f"desk,,{HEADER}\n1\n\n2",
        f"{HEADER},name",
        HEADER.replace("gender", "Gender"),
        "",
    )
    header_checks_df = inspect_headers(files_df).orderBy("drop_id")
    assert header_checks_df.select(
        "status", "missing_columns", "extra_columns", "data_rows"
    ).collect() == [
        ("ok", [], ["desk"], 2),
        ("missing columns", ["name"], [], 0),
        ("missing columns", ["gender"], ["Gender"], 0),
        ("missing columns", list(PATIENT_COLUMNS), [], 0),
    ]


def test_rejected_files_are_reported_with_missing_columns(warehouse, delivered):
    parsed_df = read_delivered_rows(
        warehouse,
        delivered(f"{HEADER}\n1", "external_id,name,gender\n2"),
        "patients.csv",
    )
    assert [row.external_id for row in parsed_df.collect()] == ["1"]
    notices = collect_by_key(warehouse.notices.read(), "item")
    assert {item: notice["reason"] for item, notice in notices.items()} == {
        "1/patients.csv": "patients.csv lacks birth_date, blood_type"
    }
