"""Tests that folders packed as Parquet can be read from any Spark-accessible filesystem, not just local disk in local mode."""

import pytest

from tests.support import assert_same_rows, read_table_rows
from wardflow.plans.radiographs.ingest import ingest_folder
from wardflow.plans.radiographs.queries import image_ingest
from wardflow.plans.training.queries import classify_backlog
from wardflow.session import get_shared_folder
from wardflow.sources.tables import read_table
from wardflow.streaming.folders import watch_folder


@pytest.fixture(params=["path on a cluster", "mount table"])
def remotely(request, spark, monkeypatch, tmp_path):
    """Yield a function that exposes a local folder as a cluster path with no scheme, or a ViewFS URI only Spark can open."""
    mount_table = tmp_path.name.replace("_", "")
    conf_key = f"fs.viewfs.mounttable.{mount_table}.link./tables"

    def to_remote_path(folder):
        if request.param == "mount table":
            spark.conf.set(conf_key, f"file://{folder}")
            return f"viewfs://{mount_table}/tables"
        get_shared_folder(spark)
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        return str(folder)

    yield to_remote_path
    spark.conf.unset(conf_key)


@pytest.fixture(scope="module")
def local_backlog(spark, awkward_dir):
    return classify_backlog(spark, awkward_dir).toArrow()


def test_backlog_classification_from_remote_path_matches_local(
    spark, awkward_dir, local_backlog, remotely
):
    assert local_backlog.num_rows
    assert_same_rows(
        classify_backlog(spark, remotely(awkward_dir)).toArrow(), local_backlog
    )


def test_image_ingest_from_remote_path_matches_local(spark, awkward_dir, remotely):
    expected = image_ingest(spark, awkward_dir).toArrow()
    assert expected.num_rows
    assert_same_rows(image_ingest(spark, remotely(awkward_dir)).toArrow(), expected)


def test_missing_remote_packed_folder_raises_file_not_found(
    warehouse, tmp_path, remotely
):
    with pytest.raises(FileNotFoundError, match="absent.parquet"):
        ingest_folder(warehouse, f"{remotely(tmp_path)}/absent.parquet/")


def test_watch_folder_streams_remote_packed_folder(
    warehouse, awkward_dir, tmp_path, remotely
):
    read_table(warehouse.spark, awkward_dir, "image_files").write.parquet(
        str(tmp_path / "in.parquet")
    )
    remote_path = f"{remotely(tmp_path)}/in.parquet"
    batch_counts = []
    watch_folder(
        warehouse,
        "count",
        remote_path,
        lambda batch_df, _: batch_counts.append(batch_df.count()),
    ).awaitTermination()
    assert sum(batch_counts) == len(read_table_rows(awkward_dir, "image_files"))
