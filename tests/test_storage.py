from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, coalesce, col, lit

from tests.support import collect_by_key, rows_of
from wardflow import session
from wardflow.plans.evaluation.reports import write_reports
from wardflow.plans.training.jobs import train_model
from wardflow.schemas import LONG, TEXT, build_struct
from wardflow.sources.folders import read_folder
from wardflow.storage.files import get_files, put_files, write_text_files
from wardflow.storage.folder import Folder
from wardflow.storage.tables import AppendTable, ConcurrentWriteError, KeyedTable
from wardflow.storage.warehouse import Warehouse

KEY_VALUE_SCHEMA = build_struct(k=TEXT, v=LONG)


@pytest.fixture
def pairs(frame):
    return lambda **values: frame(
        [{"k": k, "v": v} for k, v in values.items()], KEY_VALUE_SCHEMA
    ).coalesce(1)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_keeps_latest_value_before_and_after_compaction(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], max_changes=3)
    assert collect_sorted(table.read()) == []
    expected = {}
    for change in [{"a": 1, "b": 1}, {"b": 2, "c": 2}, {"b": None}, {"d": 4}, {"a": 5}]:
        table.upsert(pairs(**change))
        expected |= change
        assert collect_sorted(table.read()) == sorted(expected.items())
    table.compact()
    assert collect_sorted(table.read()) == sorted(expected.items())
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 1


def test_compaction_merges_small_changes_without_rewriting_base_files(
    spark, tmp_path, pairs
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], max_changes=2)
    table.upsert(pairs(**{f"k{n}": 0 for n in range(100)}))
    base_files = set(table.read().inputFiles())
    for n in range(1, 5):
        table.upsert(pairs(k0=n, **{f"k{n}": n}))

    assert base_files < set(table.read().inputFiles())
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 2
    assert collect_sorted(table.read().filter("v > 0")) == [
        ("k0", 4),
        ("k1", 1),
        ("k2", 2),
        ("k3", 3),
        ("k4", 4),
    ]


def test_append_table_compacts_commit_log_and_retains_tags(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, max_changes=3)
    for n in [*range(8), 0, 7]:
        table.append(pairs(a=n), f"runs/{n}.x")

    current_log = tmp_path / "_commits" / (tmp_path / "_commits/current").read_text()
    assert collect_sorted(table.read()) == [("a", n) for n in range(8)]
    assert len(list(current_log.iterdir())) <= 3 and table.counts_of("runs/0.x") == {
        "rows": 1
    }


def test_read_snapshot_is_isolated_from_later_writes(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    table.upsert(pairs(a=1))
    snapshot_df = table.read()
    table.upsert(snapshot_df.withColumn("v", col("v") + 1))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_upsert_from_stale_read_raises_concurrent_write_error(spark, tmp_path, pairs):
    writer, other_writer = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"]) for _ in range(2)
    )
    writer.upsert(pairs(a=1))
    stale_df = writer.read()
    other_writer.upsert(pairs(a=10))
    with pytest.raises(ConcurrentWriteError):
        writer.upsert(stale_df.withColumn("v", col("v") + 1))
    writer.upsert(writer.read().withColumn("v", col("v") + 1))
    assert collect_sorted(other_writer.read()) == [("a", 11)]


def test_tagged_append_is_idempotent(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    row_counts = [
        table.append(pairs(a=1), tag).counts["rows"]
        for tag in ("batch-0", "batch-0", "batch-1", None, None)
    ]
    assert row_counts == [1, 0, 1, 1, 1]
    assert table.read().count() == 4


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    failing_df = spark.range(0, 4, 1, 4).select(
        lit("a").alias("k"), assert_true(col("id") < 3).alias("v")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "batch-0")
    assert collect_sorted(table.read()) == []
    table.append(pairs(a=1), "batch-0")
    assert collect_sorted(table.read()) == [("a", 1)]


def test_empty_append_leaves_no_files(spark, tmp_path, pairs):
    commit = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
        pairs(a=1).filter("v > 1")
    )
    assert commit.counts == {"rows": 0} and commit.rows.count() == 0
    assert list(tmp_path.iterdir()) == []


def test_adopt_reads_source_in_place_without_modifying_it(spark, tmp_path, pairs):
    source_path = str(tmp_path / "original")
    pairs(a=1, b=1).write.parquet(source_path)
    table = KeyedTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["k"])
    table.adopt(source_path)
    table.upsert(pairs(b=2))

    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted(spark.read.parquet(source_path)) == [("a", 1), ("b", 1)]
    with pytest.raises(ValueError):
        table.adopt(source_path)


def test_files_round_trip_under_original_or_fallback_name(frame, tmp_path):
    contents = {
        "p/tórax 1.png": b"\x00\xff",
        "p/a.gz": b"plain",
        "p/" + "long" * 99: b"1",
        "p/nul\0": b"2",
    }
    contents["deep/" * 60 + "but short"] = b"3"
    files = [{"name": name, "content": content} for name, content in contents.items()]
    input_df = frame([*files, {"content": b"unnamed"}], "name string, content binary")
    stored_rows = rows_of(put_files(input_df, str(tmp_path), "name"))[:-1]
    names_df = frame(
        [*stored_rows, {"name": "absent"}], "name string, stored_as string"
    )
    result_df = get_files(
        names_df.select("name", coalesce("stored_as", "name").alias("at")),
        tmp_path.as_uri(),
        "at",
    )

    assert [row["stored_as"] is not None for row in stored_rows] == [
        False,
        False,
        True,
        True,
        False,
    ]
    assert sorted(file.name for file in (tmp_path / "p").iterdir()) == [
        "a.gz",
        "tórax 1.png",
    ]
    assert (tmp_path / "p/a.gz").read_bytes() == b"plain"
    expected = [*files, {"name": "absent", "content": None}]
    assert collect_by_key(result_df.drop("at"), "name") == {
        file["name"]: file for file in expected
    }


def test_write_text_files_preserves_order_across_arrow_batches(spark, tmp_path):
    fragments_df = spark.range(25_000).select(
        lit("long.txt").alias("file_name"),
        (col("id") % 2).alias("section"),
        "id",
        col("id").alias("text"),
    )
    write_text_files(fragments_df, str(tmp_path), ["id"], ",")
    even, odd = (",".join(map(str, range(start, 25_000, 2))) for start in (0, 1))
    assert (tmp_path / "long.txt").read_text() == f"{even}\n{odd}\n"


def test_folder_rejects_path_traversal(tmp_path):
    with pytest.raises(ValueError):
        Folder(str(tmp_path)).write("a/../../b", b"")


def test_local_paths_are_rejected_on_cluster(tmp_path):
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(cluster_session)
    stub_df = SimpleNamespace(sparkSession=cluster_session)
    operations = [
        lambda folder: Warehouse(cluster_session, folder),
        lambda folder: read_folder(cluster_session, folder),
        lambda folder: put_files(stub_df, folder, "name"),
        lambda folder: get_files(stub_df, folder, "name"),
        lambda folder: write_text_files(stub_df, folder, []),
        lambda folder: write_reports(stub_df, folder),
        lambda folder: train_model(
            SimpleNamespace(spark=cluster_session), stub_df, folder
        ),
    ]
    for operation in operations:
        with pytest.raises(ValueError, match="full URI"):
            operation(str(tmp_path))


def test_scratch_paths_use_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    previous_dir = session.get_shared_folder(spark)
    spark.conf.set(session.CHECKPOINT_DIR_KEY, str(tmp_path))
    try:
        assert Folder(session.new_scratch_path(spark, "job")).path.startswith(
            str(tmp_path)
        )
        assert session.checkpointed(spark.range(3)).count() == 3
        assert list(tmp_path.rglob("part-*"))
    finally:
        spark.conf.unset(session.CHECKPOINT_DIR_KEY)
        spark.sparkContext.setCheckpointDir(previous_dir)
