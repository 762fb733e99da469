"""Streams give the batch result although their input is shuffled, cut into batches, and they crash midway."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import write_table_folder
from tests.samples import make_triage_form
from tests.support import assert_same_rows, connect_duckdb
from wardflow.sources import inbox
from wardflow.sources.tables import stream_table, table_path
from wardflow.sql_statements import expand_placeholders, load_statement
from wardflow.storage.tables import KeyedTable
from wardflow.storage.warehouse import Warehouse
from wardflow.streaming import queries

N_BATCHES = 3


@pytest.fixture
def expected(awkward_dir):
    return lambda sql: sorted(
        connect_duckdb(awkward_dir).sql(expand_placeholders(sql)).fetchall()
    )


@pytest.fixture
def run_in_pieces(spark, warehouse, awkward_dir, tmp_path, monkeypatch):
    """Run a named stream query on one warehouse as its tables grow, and compare the end with its SQL.

    The second batch crashes twice: before it writes the table `crash_at`, and again right after.
    Given an `order`, the batches follow it, and only the rows within each are shuffled.
    """
    monkeypatch.setattr(queries, "scratch_warehouse", lambda *_, **__: warehouse)
    monkeypatch.setattr(inbox, "LINES_PER_BLOCK", 2)
    upsert = KeyedTable.upsert

    def crash(query, table_name, after_writing):
        def failing(table, *arguments):
            if not table.uri.endswith(table_name):
                return upsert(table, *arguments)
            if after_writing:
                upsert(table, *arguments)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(KeyedTable, "upsert", failing)
            query(spark, str(tmp_path))

    def run(query, streamed, crash_at, static=(), order=()):
        for name in static:
            Path(table_path(tmp_path, name)).symlink_to(table_path(awkward_dir, name))
        for batch in range(N_BATCHES):
            for name in streamed:
                table, folder = pq.read_table(table_path(awkward_dir, name)), Path(
                    table_path(tmp_path, name)
                )
                shuffled = random.Random(3).sample(range(len(table)), len(table))
                folder.mkdir(exist_ok=True)
                rows = shuffled[batch::N_BATCHES]
                if order:
                    table = table.sort_by([(column, "ascending") for column in order])
                    rows = [
                        row
                        for row in shuffled
                        if row * N_BATCHES // len(table) == batch
                    ]
                pq.write_table(table.take(rows), folder / f"{batch}.parquet")
            if batch == 1:
                crash(query, crash_at, after_writing=False)
                crash(query, crash_at, after_writing=True)
            result = query(spark, str(tmp_path))
        assert_same_rows(
            result.toArrow(),
            connect_duckdb(awkward_dir)
            .sql(load_statement(query.__name__))
            .to_arrow_table(),
        )

    return run


def count_by(table, *columns):
    return sorted(map(tuple, table.read().groupBy(*columns).count().collect()))


def test_the_inbox_loads_and_audits_each_drop_once(run_in_pieces, warehouse, expected):
    run_in_pieces(queries.stream_inbox_etl, ["inbox_files"], crash_at="inbox")

    runs = warehouse.runs.read().select(
        "run_id", "trigger_type", "status", "records_processed", "records_rejected"
    )
    assert sorted(map(tuple, runs.collect())) == expected("""
        SELECT 'watcher-' || drop_id, 'watcher', status, coalesce(sum(valid), 0), coalesce(sum(rejected), 0)
        FROM ${inbox_quality_backfill} GROUP BY drop_id, status
        """)
    loaded = "FROM ${inbox_quality_backfill} WHERE status = 'success' GROUP BY 1"
    assert count_by(warehouse.quality, "dimension") == expected(
        f"SELECT dimension, count(*) {loaded}"
    )
    assert count_by(warehouse.rejects, "source_file") == expected(
        f"SELECT dimension || '.csv', sum(rejected) {loaded}"
    )
    ledger = queries.inbox.inbox_ledger_table(warehouse).read()
    assert ledger.filter("processed AND records IS NOT NULL").isEmpty()
    assert sorted(
        inbox.select_file_metadata(ledger).groupBy("processed").count().collect()
    ) == expected(
        "SELECT drop_id IN (SELECT drop_id FROM ${complete_drops}), count(*) FROM ${delivered_files} GROUP BY 1"
    )


def test_the_flat_inbox_loads_and_audits_each_pair_once(
    run_in_pieces, warehouse, expected, monkeypatch
):
    monkeypatch.setattr(queries.flat_inbox, "FILES_PER_TASK", 4)
    order = ["arrived_at", "drop_id", "file_name"]
    run_in_pieces(
        queries.stream_flat_inbox, ["inbox_files"], crash_at="flat_inbox", order=order
    )

    runs = warehouse.runs.read().select("run_id", "status", "records_rejected")
    assert sorted(map(tuple, runs.collect())) == expected("""
        SELECT 'watcher-flat-' || run_no, replace(outcome, 'loaded', 'success'), coalesce(sum(rejected), 0)
        FROM ${stream_flat_inbox} WHERE run_no IS NOT NULL GROUP BY ALL
        """)
    totals = [(warehouse.quality.read().count(), warehouse.rejects.read().count())]
    assert totals == expected(
        "SELECT count(valid), sum(rejected) FROM ${stream_flat_inbox}"
    )


def test_a_plain_session_keeps_stream_state_in_rocksdb_and_counts_forms_without_id_or_time(
    spark, tmp_path
):
    plain = spark.newSession()
    assert "RocksDB" not in plain.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    forms = write_table_folder(
        tmp_path,
        {
            "triage_requests": [make_triage_form(None, received_at=None)] * 3
            + [make_triage_form(1)] * 2
        },
    )
    warehouse = Warehouse(plain, str(tmp_path / "warehouse"))
    stream = queries.counts.count_triage_levels(
        warehouse, stream_table(plain, forms, "triage_requests")
    )
    stream.awaitTermination()

    assert any(
        "rocksdb" in metric
        for metric in stream.lastProgress.stateOperators[0].customMetrics
    )
    assert sorted(
        row.total
        for row in queries.counts.hourly_triage(warehouse).read().dropna().collect()
    ) == [1, 3]


def test_each_complete_drop_is_announced_once(run_in_pieces, warehouse, expected):
    run_in_pieces(queries.stream_file_pairs, ["inbox_files"], crash_at="drop_states")
    announced = count_by(queries.file_pairs.ready_drops_table(warehouse), "drop_id")
    assert announced == expected("SELECT drop_id, 1 FROM ${complete_drops}")


def test_repeated_admissions_never_count_again(run_in_pieces, warehouse, expected):
    run_in_pieces(
        queries.stream_daily_admissions,
        ["admission_rows"],
        "daily_admissions",
        static=["patient_rows"],
    )
    assert count_by(warehouse.rejects, "rejection_reason") == expected(
        "SELECT rejection_reason, n_rejected FROM ${reject_reason_counts} WHERE source_file = 'admissions.csv'"
    )


def test_redelivered_forms_never_count_again(run_in_pieces, warehouse, expected):
    run_in_pieces(
        queries.stream_triage_levels, ["triage_requests"], crash_at="hourly_triage"
    )
    assert count_by(warehouse.rejects, "rejection_reason") == expected("""
        SELECT 'invalid ' || array_to_string(failed_fields, ', '), count(*)
        FROM ${validate_triage} WHERE NOT is_valid GROUP BY 1
        """)


def test_late_alerts_count_in_their_own_hour(run_in_pieces):
    run_in_pieces(
        queries.stream_alerts_per_hour,
        queries.ACTIVITY_TABLES,
        crash_at="hourly_alerts",
    )


def test_no_picture_is_attached_twice(run_in_pieces, warehouse, awkward_dir, expected):
    warehouse.patients.adopt(table_path(awkward_dir, "patient_docs"))
    run_in_pieces(queries.stream_image_ingest, ["image_files"], crash_at="patients")

    objects = [
        (f"{file.parent.name}/{file.name}", file.stat().st_size)
        for file in Path(warehouse.objects).glob("*/*")
    ]
    assert sorted(objects) == expected(
        "SELECT object_key, file_size_bytes FROM ${image_ingest}"
    )
